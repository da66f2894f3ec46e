from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from nightledger.llm import queries
from nightledger.llm.flow import plan_transfers
from nightledger.llm.sharding import ShardedCorpus, compute_equal_capacities
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_documents
from tests.support import assert_same_rows


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    max_doc_size = max((row.size for row in rows), default=0)
    assert all(
        abs(sizes[shard] - sizes.total() / n_shards) <= max_doc_size
        for shard in range(n_shards)
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 50), st.integers(0, 50), st.sampled_from("abc")),
        min_size=1,
        max_size=12,
    )
)
def test_plan_minimizes_total_and_cross_zone_data_movement(shards):
    sizes, capacities, zones = (dict(enumerate(column)) for column in zip(*shards))
    capacities[0] += max(sum(sizes.values()) - sum(capacities.values()), 0)
    transfers = plan_transfers(sizes, capacities, zones)
    final_sizes = Counter(sizes)
    zone_excess = Counter()
    for origin, target, size in transfers:
        final_sizes.update({origin: -size, target: size})
    for shard, zone in zones.items():
        zone_excess[zone] += sizes[shard] - capacities[shard]
    assert all(0 <= final_sizes[shard] <= capacities[shard] for shard in sizes)
    assert (
        sum(t.size for t in transfers) == (Counter(sizes) - Counter(capacities)).total()
    )
    assert (
        sum(t.size for t in transfers if zones[t.origin] != zones[t.target])
        == (+zone_excess).total()
    )


def test_planning_scales_to_tens_of_thousands_of_shards():
    sizes = {shard: 1_000 + shard % 700 for shard in range(20_000)}
    zones = {shard: f"rack {shard % 50}" for shard in range(25_000)}
    assert (
        len(
            plan_transfers(
                sizes, compute_equal_capacities(sum(sizes.values()), 25_000), zones
            )
        )
        < 25_000
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 10}, {0: 4, 1: 5})


@pytest.mark.usefixtures("side_by_side")
def test_resharding_up_then_down_rewrites_only_affected_parts(
    finely_divided, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("shards")
    docs = documents(
        finely_divided,
        [(doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(900)],
    )
    old = ShardedCorpus.create(
        docs,
        expr("if(doc_id % 3 = 0, 0, doc_id % 4)"),
        f"{folder}/four",
        part_bytes=8_000,
    )
    total_bytes = old.sizes().total()
    scaled_up, transfers = old.reshard(
        compute_equal_capacities(total_bytes, 5), f"{folder}/five"
    )
    before, after = (
        {row.document.doc_id: row for row in corpus.read().collect()}
        for corpus in (old, scaled_up)
    )
    assert_balanced_and_contiguous(list(after.values()), 5)
    moved_bytes = sum(
        row.size for doc_id, row in after.items() if row.shard != before[doc_id].shard
    )
    assert (
        moved_bytes
        == sum(t.size for t in transfers)
        == pytest.approx(old.sizes()[0] - total_bytes / 5, abs=400)
    )
    assert all(
        row.slot == before[doc_id].slot
        for doc_id, row in after.items()
        if row.shard == before[doc_id].shard
    )
    assert (
        sum(part.bytes for part in set(old.parts) - set(scaled_up.parts))
        < moved_bytes + 12_000
    )

    scaled_down, _ = ShardedCorpus(finely_divided, f"{folder}/five").reshard(
        compute_equal_capacities(total_bytes, 2), f"{folder}/two"
    )
    assert_balanced_and_contiguous(scaled_down.read().collect(), 2)
    assert_same_rows(scaled_down.read().select("document.*"), docs)
    with pytest.raises(FileExistsError):
        old.reshard(old.sizes(), f"{folder}/two")


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=len)
def test_resharding_preserves_edge_case_rows(spark, tmp_path_factory, rows):
    folder = tmp_path_factory.mktemp("shards")
    docs = documents(spark, rows)
    old = ShardedCorpus.create(docs, expr("doc_id % 2"), f"{folder}/old")
    new, _ = old.reshard(
        compute_equal_capacities(old.sizes().total(), 3), f"{folder}/new"
    )
    assert_balanced_and_contiguous(new.read().collect(), 3)
    assert_same_rows(new.read().select("document.*"), docs)


@pytest.mark.usefixtures("side_by_side")
def test_rebalances_corpus_sharded_by_source(spark, sample, tmp_path_factory):
    shard_key = expr("pmod(hash(source), 32)")
    old = ShardedCorpus.create(
        queries.read_table(spark, sample), shard_key, tmp_path_factory.mktemp("shards")
    )
    resharded_rows = queries.reshard_evenly(old).collect()
    assert_balanced_and_contiguous(resharded_rows, 40)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in read_documents(sample)
    ]
    assert_same_rows([row[:3] for row in resharded_rows], expected)
