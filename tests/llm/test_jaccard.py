from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightledger.llm import queries, queries_sql, signature_tree
from nightledger.llm.jaccard import (
    TILE_SHINGLES_CONF,
    drop_near_copies,
    cluster_near_duplicates,
)
from nightledger.llm.ragged import lengths_to_bounds
from nightledger.llm.signature_tree import (
    SignatureTree,
    find_similar_pairs,
    build_token_bitmaps,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_ascii,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, new_session


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    word_lists = [split_words(lowercase_ascii(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in word_lists
    ]
    labels, link_counts = list(range(len(rows))), [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], Fraction(threshold)):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (
            row[0],
            len(shingle_sets[i]),
            rows[labels[i]][0],
            labels[i] == i,
            link_counts[i],
        )
        for i, row in enumerate(rows)
    ]


def families(seed: int) -> list[tuple[int, str]]:
    """Generate near-duplicates around the threshold, edit chains, numbered templates and texts with a long shared prefix."""
    rng, texts = random.Random(seed), []
    for group_id, (num_words, num_copies) in enumerate(
        [(90, 110), (60, 25), (200, 12), (30, 10), (6, 5)]
    ):
        versions = [generate_text(group_id, num_words).split()]
        for _ in range(num_copies):
            words = list(versions[0] if group_id == 0 else rng.choice(versions[-3:]))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = rng.choice(
                    [["ta"], ["ne"], [f"new{rng.random()}"]]
                )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [f"{generate_text(10, 40)} serial{i}" for i in range(30)]
    texts += [f"{generate_text(11, 14)} serial{i}" for i in range(5)] + [
        generate_text(11, 14)
    ]
    texts += [f"{generate_text(12, 14)} serial{i}" for i in range(5)]
    texts += [f"{generate_text(13, 80)} {generate_text(100 + i, i)}" for i in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def build_signature_trees(
    token_sets: list[set[int]], *index_ranges: range
) -> list[SignatureTree]:
    sizes = np.array(list(map(len, token_sets)))
    bitmaps = build_token_bitmaps(
        np.array([token for token_set in token_sets for token in token_set]),
        lengths_to_bounds(sizes),
    )
    return [
        SignatureTree(np.array(indices), bitmaps, sizes) for indices in index_ranges
    ]


@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=70),
    st.data(),
)
def test_tree_traversal_matches_brute_force_pairs(token_sets, data):
    threshold = Fraction(data.draw(st.integers(1, 20)), 20)
    split_index = data.draw(st.integers(1, len(token_sets) - 1))
    full_tree, left_tree, right_tree = build_signature_trees(
        token_sets,
        range(len(token_sets)),
        range(split_index),
        range(split_index, len(token_sets)),
    )

    def collect_pairs(*trees: SignatureTree) -> list[tuple]:
        return sorted(
            tuple(sorted(pair))
            for chunk in find_similar_pairs(*trees, threshold)
            for pair in zip(*chunk)
        )

    pairs = itertools.combinations(range(len(token_sets)), 2)
    expected = [
        (a, b) for a, b in pairs if is_similar(token_sets[a], token_sets[b], threshold)
    ]
    assert collect_pairs(full_tree, full_tree) == expected
    assert collect_pairs(left_tree, right_tree) == [
        (a, b) for a, b in expected if a < split_index <= b
    ]
    assert collect_pairs(left_tree, left_tree) == [
        (a, b) for a, b in expected if b < split_index
    ]


def test_unrelated_clusters_are_pruned_at_internal_nodes(monkeypatch):
    token_sets = [
        {*range(base, base + 70)} - {base + offset}
        for offset in range(4)
        for base in range(0, 25_600, 100)
    ]
    comparisons = []
    original_may_reach = signature_tree._may_reach
    monkeypatch.setattr(
        signature_tree,
        "_may_reach",
        lambda *args: comparisons.append(args[1]) or original_may_reach(*args),
    )
    (tree,) = build_signature_trees(token_sets, range(len(token_sets)))
    assert (
        sum(
            len(left_ids)
            for left_ids, _ in find_similar_pairs(tree, tree, Fraction(4, 5))
        )
        == 256 * 6
    )
    assert sum(map(len, comparisons)) < len(token_sets) ** 2 / 50


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize(
    ("rows", "width", "threshold"),
    [
        (families(1), 4, "0.85"),
        (families(2), 5, "0.8"),
        (families(3), 1, "0.5"),
        (EDGE_CASE_ROWS, 4, "0.85"),
        ([], 5, "0.8"),
    ],
    ids=["four words", "five words", "single words", "odd", "empty"],
)
def test_clusters_and_link_counts_match_brute_force(
    finely_divided, rows, width, threshold
):
    clusters_df = cluster_near_duplicates(
        documents(finely_divided, rows), width, float(threshold), count_links=True
    )
    assert_same_rows(
        clusters_df.drop("text_key"), brute_force_clusters(rows, width, threshold)
    )


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize(("seed", "threshold"), [(4, "0.85"), (5, "0.92")])
def test_skipping_links_within_components_preserves_clusters(spark, seed, threshold):
    docs_df = documents(new_session(spark, {TILE_SHINGLES_CONF: "200"}), families(seed))
    clusters_df = cluster_near_duplicates(docs_df, 4, float(threshold)).drop("text_key")
    assert_same_rows(
        clusters_df,
        [row[:-1] for row in brute_force_clusters(families(seed), 4, threshold)],
    )


@pytest.mark.usefixtures("side_by_side")
def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 24).split()
    other_words = generate_text(2, 24).split()
    rows = [
        (1, words),
        (2, words[:20]),
        (3, other_words),
        (4, other_words[:19]),
        (4, other_words[:19]),
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    )
    deduplicated_df = drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,), (4,)])


@pytest.mark.usefixtures("side_by_side")
def test_query_matches_reference_sql(spark, sample, database):
    assert_matches_sql(
        queries.find_near_duplicate_clusters(spark, sample),
        database,
        queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL,
    )
