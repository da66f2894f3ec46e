from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from nightledger.llm import exact_copies, queries, queries_sql
from nightledger.llm.exact_copies import drop_exact_copies, find_exact_duplicates
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    lowercase_ascii,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

ROWS_WITH_DUPLICATES = [
    (doc_id, generate_text(doc_id if doc_id % 3 else 0, 12)) for doc_id in range(3_000)
]


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowercase_ascii(text)].append(doc_id)
    sorted_groups = {
        text: sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for text, ids in groups.items()
    }
    return [
        (
            doc_id,
            ids[-1],
            len(ids),
            row_number == len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in sorted_groups.items()
        for row_number, doc_id in enumerate(ids, 1)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, (20, "É"), (21, "é")],
        ROWS_WITH_DUPLICATES,
        EDGE_CASE_ROWS[:1],
        [],
    ],
    ids=len,
)
def test_duplicate_groups_match_brute_force(finely_divided, rows):
    assert_same_rows(
        find_exact_duplicates(documents(finely_divided, rows)).drop("text_key"),
        brute_force_duplicates(rows),
    )


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark):
    docs_df = documents(spark, ROWS_WITH_DUPLICATES).coalesce(1)
    assert (
        exact_copies._screen(docs_df, bytes.lower, spare_bits=0)
        .where("suspect IS NOT NULL")
        .count()
        > 1_500
    )
    assert_same_rows(
        find_exact_duplicates(docs_df, spare_bits=0).drop("text_key"),
        brute_force_duplicates(ROWS_WITH_DUPLICATES),
    )


def test_prefilter_excludes_most_unique_texts_from_shuffle(spark):
    docs_df = documents(spark, ROWS_WITH_DUPLICATES)
    assert (
        1_000
        <= exact_copies._screen(docs_df, bytes.lower, spare_bits=8)
        .where("suspect IS NOT NULL")
        .count()
        < 1_020
    )


def test_handles_repartitioned_input_with_empty_partitions(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).repartition(12, "doc_id")
    assert_same_rows(
        find_exact_duplicates(docs_df).drop("text_key"),
        brute_force_duplicates(EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (None, "d"),
        (None, "a"),
        (4, None),
        (5, ""),
    ]
    expected = [(2, "A"), (3, "b"), (3, "c"), (None, "d"), (5, "")]
    assert_same_rows(
        drop_exact_copies(documents(spark, rows)),
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_query_matches_reference_sql(spark, sample, database):
    assert_matches_sql(
        queries.find_exact_duplicate_groups(spark, sample),
        database,
        queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
    )
