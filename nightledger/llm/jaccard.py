"""Exact Jaccard similarity self-join on the word shingles of documents, using signature trees.

Spark prunes the candidate pairs without losing any *link* (a pair that meets the threshold):

1. Compute each shingle's document frequency. A shingle unique to one document cannot contribute to
   an overlap, so documents with too many unique shingles are pruned. This eliminates most documents.
2. Group documents with the same set size and shared shingles into a *profile* with one representative.
   This collapses exact duplicates, as well as templates that differ only in a serial number.
3. Apply prefix filtering: two similar sets must share one of the rarest few shingles of each. Profiles
   that share such a shingle go to the same block, or *cell*, identified by their smallest node id.
4. Split large cells into *tiles*. Each tile pair is a task of bounded size that builds both signature
   trees and traverses them together (:mod:`nightledger.llm.signature_tree`).

A pair that occurs in several cells is counted only in the first. Tasks return one row per profile, not per link.

Very large near-duplicate clusters avoid an all-pairs comparison. The first pass compares tiles only with
their neighbours, which is enough to connect the cluster. A second pass skips pairs within that component.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from nightledger.llm.corpus_counts import Batches, join_leave_one_out_counts, tally
from nightledger.llm.documents import filter_documents
from nightledger.llm.golomb import KeySpace
from nightledger.llm.ragged import (
    lengths_to_bounds,
    count_per_segment,
    flatten_bytes,
    get_segment_positions,
)
from nightledger.llm.signature_tree import (
    SignatureTree,
    find_similar_pairs,
    build_token_bitmaps,
)
from nightledger.llm.words import extend_hashes, find_words, lower_ascii
from nightledger.operators.frames import aggregate
from nightledger.operators.graph import connected_components
from nightledger.operators.skew import skew_aware_join, filter_by_keys
from nightledger.storage.scratch import materialize_to_parquet

TILE_SHINGLES_CONF = "spark.nightledger.tileShingles"

_DEFAULT_TILE_SHINGLES = 1 << 20
# A tile's bitmaps take at most one bit per (profile, shingle), so tiles with more profiles get fewer shingles.
_PROFILES_PER_FULL_TILE = 256
# Profiles per tile in the first pass, where comparisons extend only to adjacent tiles.
_SMALL_TILE_SIZE = 32
# Key collisions only inflate shingle frequencies, which costs time but never loses a link.
_EXTRA_HASH_BITS = 8
_DOC_PROFILE_COLUMNS = (
    "row_id bigint, doc_id bigint, text_key bigint, n_shingles bigint, n_shared bigint, bulk bigint, "
    "profile string, rarest array<bigint>, text binary"
)
_LINK_COLUMNS = "node bigint, leader bigint, links bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return (doc_id, text_key, n_shingles, component_id, kept) for each row of ``docs``.

    Each text is split on ASCII whitespace, with A-Z lower-cased, and converted to a set of shingles of
    ``shingle_words`` words; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Two
    rows are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest
    doc_id in the connected component, and ``kept`` marks exactly one of its rows with that doc_id.

    ``count_links`` adds an ``n_links`` column. This requires finding every link, even within a component,
    so the cost is quadratic in the number of profiles per cluster.

    Texts that are null or have no words are never linked. Duplicate rows are linked to each other.
    ``component_id`` is null only if the component has no non-null id. Other columns are ignored, and
    empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    batches = Batches.of(docs)
    key_space = KeySpace.sized(
        batches.text_bytes // 7, batches.count, batches.count, _EXTRA_HASH_BITS
    )
    tasks = _JoinTasks(
        shingle_words, Fraction(threshold).limit_denominator(10**6), key_space
    )
    frequencies_df = join_leave_one_out_counts(
        batches.explode(key_space, tasks.count_shingles), key_space
    )
    doc_profiles_df = materialize_to_parquet(
        batches.regroup(frequencies_df, tasks.describe, _DOC_PROFILE_COLUMNS)
    )
    profiles_df = materialize_to_parquet(_aggregate_profiles(doc_profiles_df))
    texts_df = doc_profiles_df.where("profile IS NOT NULL").selectExpr(
        "row_id AS node", "text"
    )

    def find_links(
        members_df: DataFrame, tile_plan_df: DataFrame, exhaustive: bool
    ) -> DataFrame:
        tile_pairs_df = skew_aware_join(
            _assign_tile_pairs(members_df, tile_plan_df, exhaustive), texts_df, "node"
        )
        return materialize_to_parquet(
            tile_pairs_df.groupBy("cell", "low", "high").applyInArrow(
                lambda rows: tasks.link(rows), _LINK_COLUMNS
            )
        )

    members_df = _explode_cell_members(profiles_df)
    tile_plan_df = materialize_to_parquet(
        _plan_cell_tiles(members_df, exhaustive=count_links)
    )
    links_df = find_links(members_df, tile_plan_df, exhaustive=count_links)
    pending_cells_df = tile_plan_df.where("other_tiles + crowd_tiles > 2")
    if not count_links and not pending_cells_df.isEmpty():
        members_df = materialize_to_parquet(
            _regroup_by_component(
                filter_by_keys(members_df, pending_cells_df, "cell"), links_df
            )
        )
        links_df = links_df.union(
            find_links(
                members_df,
                _plan_cell_tiles(members_df, exhaustive=True),
                exhaustive=True,
            )
        )
    clusters_df = _assign_clusters(
        doc_profiles_df,
        _summarise_linked_profiles(profiles_df, links_df, tasks.threshold),
    )
    return clusters_df if count_links else clusters_df.drop("n_links")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, one per component, with all their columns."""
    return filter_documents(
        docs, cluster_near_duplicates(docs, shingle_words, threshold)
    )


def _aggregate_profiles(doc_profiles_df: DataFrame) -> DataFrame:
    return aggregate(
        doc_profiles_df.where("profile IS NOT NULL"),
        ["profile", "n_shingles", "n_shared"],
        "min(row_id) AS node",
        "count(*) AS twins",
        "max(bulk) AS bulk",
        "min(struct(doc_id IS NULL AS unnamed, doc_id, text_key, row_id)) AS first",
        "any_value(rarest) AS rarest",
    )


def _explode_cell_members(profiles_df: DataFrame) -> DataFrame:
    """Return one row per (profile, cell), with the profile's ``earlier`` cells.

    ``party`` groups the members whose first cell is the same, and is null in that first cell.
    """
    postings_df = profiles_df.selectExpr(
        "node", "twins", "bulk", "explode(rarest) AS shingle"
    )
    shingle_cells_df = aggregate(
        postings_df, ["shingle"], "min(node) AS cell", "count(*) AS holders"
    ).where("holders > 1")
    assignments_df = skew_aware_join(postings_df, shingle_cells_df, "shingle")
    node_cells_df = materialize_to_parquet(
        aggregate(
            assignments_df,
            ["node", "twins", "bulk"],
            "sort_array(collect_set(cell)) AS cells",
        )
    )
    members_df = node_cells_df.selectExpr("*", "posexplode(cells) AS (place, cell)")
    earlier_cell_exprs = (
        "slice(cells, 1, place) AS earlier",
        "if(place > 0, cells[0], NULL) AS party",
    )
    return members_df.selectExpr("cell", "node", "twins", "bulk", *earlier_cell_exprs)


def _regroup_by_component(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Replace each member's ``party`` with its connected component, based on the links found so far."""
    components_df = _find_components(links_df).selectExpr("node", "component AS party")
    return skew_aware_join(members_df.drop("party"), components_df, "node", "left")


def _plan_cell_tiles(members_df: DataFrame, exhaustive: bool) -> DataFrame:
    """Compute each cell's tile counts for its largest ``party`` group (``crowd``) and for its other members.

    Members of the same group need no comparison, so the largest group's tiles are not paired with each
    other, and cells with no other members are dropped. An ``exhaustive`` search replicates each tile once per
    other tile, so its tiles are made only small enough for a cell's tile pairs to fill all shuffle partitions.
    """
    conf = members_df.sparkSession.conf
    max_shingles = int(conf.get(TILE_SHINGLES_CONF, str(_DEFAULT_TILE_SHINGLES)))
    pairs_per_partition = (
        f"(size - largest.size) / {conf.get('spark.sql.shuffle.partitions')} * size"
    )
    max_profiles = (
        f"greatest(sqrt({pairs_per_partition}), {_SMALL_TILE_SIZE})"
        if exhaustive
        else _SMALL_TILE_SIZE
    )

    def build_tile_count_expr(size_expr: str, weight_expr: str) -> str:
        bitmap_tiles_expr = f"sqrt({weight_expr} / {max_shingles} * {size_expr} / {_PROFILES_PER_FULL_TILE})"
        return f"int(ceil(greatest({weight_expr} / {max_shingles}, {bitmap_tiles_expr}, {size_expr} / {max_profiles})))"

    groups_df = aggregate(
        members_df, ["cell", "party"], "count(*) AS size", "sum(bulk) AS bulk"
    )
    largest_group_expr = "max(if(party IS NULL, struct(0L AS bulk, 0L AS size, party), struct(bulk, size, party))) AS largest"
    tile_plan_df = aggregate(
        groups_df,
        ["cell"],
        "sum(size) AS size",
        "sum(bulk) AS bulk",
        largest_group_expr,
    ).selectExpr(
        "cell",
        "largest.party AS crowd",
        f"{build_tile_count_expr('largest.size', 'largest.bulk')} AS crowd_tiles",
        f"{build_tile_count_expr('(size - largest.size)', '(bulk - largest.bulk)')} AS other_tiles",
    )
    return tile_plan_df.where("other_tiles > 0")


def _assign_tile_pairs(
    members_df: DataFrame, tile_plan_df: DataFrame, exhaustive: bool
) -> DataFrame:
    """Assign each member a ``tile`` and replicate it for every tile pair (``low``, ``high``) it is compared in."""
    tiled_df = skew_aware_join(members_df, tile_plan_df, "cell").selectExpr(
        "*",
        "if(party = crowd, other_tiles + pmod(hash(node), crowd_tiles), pmod(hash(node), other_tiles)) AS tile",
        "other_tiles + if(party = crowd, 0, crowd_tiles) - 1 AS last_partner",
    )
    first_tile, last_tile = (
        ("0", "last_partner")
        if exhaustive
        else ("greatest(tile - 1, 0)", "least(tile + 1, last_partner)")
    )
    paired_df = tiled_df.where(f"{first_tile} <= {last_tile}").selectExpr(
        "*", f"explode(sequence({first_tile}, {last_tile})) AS partner"
    )
    pair_exprs = ("least(tile, partner) AS low", "greatest(tile, partner) AS high")
    return paired_df.selectExpr("node", "twins", "earlier", "cell", "tile", *pair_exprs)


def _find_components(links_df: DataFrame) -> DataFrame:
    components_df = connected_components(
        links_df.selectExpr("node AS member", "leader AS anchor")
    )
    return components_df.selectExpr("member AS node", "component")


def _summarise_linked_profiles(
    profiles_df: DataFrame, links_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (profile, n_links, first) for profiles whose rows have links. ``first`` is the component's first row."""
    node_links_df = aggregate(links_df, ["node"], "sum(links) AS links").join(
        _find_components(links_df), "node"
    )
    intra_profile_match = f"n_shared * {threshold.denominator} >= (2 * n_shingles - n_shared) * {threshold.numerator}"
    summary_df = profiles_df.join(node_links_df, "node", "left").selectExpr(
        "profile",
        "first",
        "coalesce(component, node) AS component",
        f"coalesce(links, 0) + if({intra_profile_match}, twins - 1, 0) AS n_links",
    )
    summary_df = materialize_to_parquet(summary_df.where("n_links > 0"))
    return skew_aware_join(
        summary_df.drop("first"),
        aggregate(summary_df, ["component"], "min(first) AS first"),
        "component",
    )


def _assign_clusters(
    doc_profiles_df: DataFrame, linked_profiles_df: DataFrame
) -> DataFrame:
    rows_df = doc_profiles_df.select(
        "row_id", "doc_id", "text_key", "n_shingles", "profile"
    )
    candidates_df = skew_aware_join(
        rows_df.where("profile IS NOT NULL"), linked_profiles_df, "profile", "left"
    )
    return candidates_df.unionByName(
        rows_df.where("profile IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(first.row_id, row_id) = row_id AS kept",
        "coalesce(n_links, 0) AS n_links",
    )


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their bounds."""
    data, byte_bounds = flatten_bytes(texts)
    words = find_words(lower_ascii(data), byte_bounds)
    positions = get_segment_positions(words.bounds)
    hashes = words.hashes
    for length in range(1, shingle_words):
        hashes = np.where(
            positions >= length, extend_hashes(np.roll(hashes, 1), words.hashes), hashes
        )
    is_shingle_end = (positions >= shingle_words - 1) | (np.roll(positions, -1) == 0)
    hashes = hashes[is_shingle_end]
    bounds = lengths_to_bounds(count_per_segment(is_shingle_end, words.bounds))
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = (hashes != np.roll(hashes, 1)) | (get_segment_positions(bounds) == 0)
    return hashes[is_first], lengths_to_bounds(count_per_segment(is_first, bounds))


@dataclass(frozen=True)
class _JoinTasks:
    """The three executor-side steps that process document text."""

    shingle_words: int
    threshold: Fraction
    space: KeySpace

    def count_shingles(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return tally(
            self.space.keys_of(build_shingle_sets(texts, self.shingle_words)[0])
        )

    def describe(self, batch: pa.Table, other_batch_counts: np.ndarray) -> pa.Table:
        """Compute each row's set size. Candidate rows also get a profile and rarest shingles, and keep their text."""
        shingles, bounds = build_shingle_sets(batch["text"], self.shingle_words)
        _, inverse, counts = np.unique(
            self.space.keys_of(shingles), return_inverse=True, return_counts=True
        )
        doc_frequency = (counts + other_batch_counts)[inverse]
        sizes = np.diff(bounds)
        shared_counts = count_per_segment(doc_frequency > 1, bounds)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        is_candidate = (sizes > 0) & (shared_counts >= min_overlap)
        profiles = [None] * len(sizes)
        prefixes = [None] * len(sizes)
        for row in np.flatnonzero(is_candidate):
            shared_indices = bounds[row] + np.flatnonzero(
                doc_frequency[bounds[row] : bounds[row + 1]] > 1
            )
            profiles[row] = xxhash.xxh3_128_hexdigest(
                shingles[shared_indices].tobytes() + sizes[row].tobytes()
            )
            frequency_order = shared_indices[
                np.argsort(doc_frequency[shared_indices], kind="stable")
            ]
            prefixes[row] = shingles[
                frequency_order[: shared_counts[row] - min_overlap[row] + 1]
            ].view(np.int64)
        return pa.table(
            {
                "row_id": batch["batch"].to_numpy() << 32 | np.arange(len(sizes)),
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": sizes,
                "n_shared": shared_counts,
                "bulk": np.maximum(
                    sizes, pc.binary_length(batch["text"]).to_numpy() // 8
                ),
                "profile": pa.array(profiles, pa.string()),
                "rarest": pa.array(prefixes, pa.list_(pa.int64())),
                "text": pc.if_else(is_candidate, batch["text"], None),
            }
        )

    def link(self, rows: pa.Table) -> pa.Table:
        """Compare a tile pair. Return each linked profile's matching row count and component root (``leader``)."""
        shingles, bounds = build_shingle_sets(rows["text"], self.shingle_words)
        bitmaps = build_token_bitmaps(shingles, bounds)
        sizes = np.diff(bounds)
        earlier_cells = rows["earlier"].combine_chunks()
        earlier_bitmaps = build_token_bitmaps(
            earlier_cells.flatten().to_numpy(),
            lengths_to_bounds(earlier_cells.value_lengths().to_numpy()),
        )
        nodes, doc_counts, tiles = (
            rows[name].to_numpy() for name in ("node", "twins", "tile")
        )
        tile_members = [
            np.flatnonzero(tiles == tile)
            for tile in {rows["low"][0].as_py(), rows["high"][0].as_py()}
        ]
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        if all(map(len, tile_members)):
            trees = [SignatureTree(members, bitmaps, sizes) for members in tile_members]
            for left_indices, right_indices in find_similar_pairs(
                trees[0], trees[-1], self.threshold
            ):
                is_new = ~(
                    earlier_bitmaps[left_indices] & earlier_bitmaps[right_indices]
                ).any(axis=1)
                left_indices = left_indices[is_new]
                right_indices = right_indices[is_new]
                np.add.at(link_counts, left_indices, doc_counts[right_indices])
                np.add.at(link_counts, right_indices, doc_counts[left_indices])
                roots = _union_components(roots, left_indices, right_indices)
        return pa.table(
            {"node": nodes, "leader": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _union_components(
    roots: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Merge components along the given links (union-find) and return the smallest index in each node's component."""
    while (needs_merge := roots[left_indices] != roots[right_indices]).any():
        left_indices = roots[left_indices[needs_merge]]
        right_indices = roots[right_indices[needs_merge]]
        np.minimum.at(
            roots,
            np.maximum(left_indices, right_indices),
            np.minimum(left_indices, right_indices),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
