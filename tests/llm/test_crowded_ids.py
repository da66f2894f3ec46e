"""Data skew tests on a synthetic corpus: a third of the rows are duplicates of one row, another third have null IDs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from nightledger.llm.backoff import score_documents
from nightledger.llm.corpus_counts import Batches
from nightledger.llm.exact_copies import drop_exact_copies
from nightledger.llm.jaccard import drop_near_copies
from nightledger.llm.packing import split_into_pieces, pack_pieces
from nightledger.llm.sharding import ShardedCorpus
from nightledger.llm.token_store import TokenStore
from tests.llm.corpora import documents, reference_token_ids, generate_text
from tests.support import assert_same_rows, new_session

pytestmark = pytest.mark.usefixtures("side_by_side")

ROWS_PER_GROUP = 2000
REPEATED = (-1, generate_text(ROWS_PER_GROUP, 12))
NAMELESS = (None, generate_text(ROWS_PER_GROUP + 1, 12))
DISTINCT_ROWS = [
    (doc_id, generate_text(doc_id, 12)) for doc_id in range(ROWS_PER_GROUP)
]
ROWS = [*[NAMELESS] * ROWS_PER_GROUP, *[REPEATED] * ROWS_PER_GROUP, *DISTINCT_ROWS]


def test_batches_are_balanced(finely_divided):
    batches = Batches.of(documents(finely_divided, ROWS))
    sizes = Counter(row.batch for row in batches.rows.collect())
    assert batches.count > 10 and sizes.total() == len(ROWS)
    assert max(sizes.values()) < 1.5 * len(ROWS) / batches.count


@pytest.mark.parametrize("drop_copies", [drop_exact_copies, drop_near_copies])
def test_deduplication_keeps_one_row_per_group(finely_divided, drop_copies):
    deduplicated_df = drop_copies(documents(finely_divided, ROWS))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [REPEATED, NAMELESS, *DISTINCT_ROWS]
    )


def test_duplicate_rows_get_same_score_across_batches(finely_divided):
    score_counts = Counter(
        score_documents(documents(finely_divided, ROWS))
        .select("doc_id", "log10_score")
        .collect()
    )
    assert sorted(score_counts.values()) == [1] * ROWS_PER_GROUP + [ROWS_PER_GROUP] * 2


def test_packing_groups_are_balanced(spark, tokenizer):
    num_groups = 12
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, ROWS), tokenizer, 128), 128, num_groups
    )
    sizes = Counter(row.sequence_id % num_groups for row in packed_df.collect())
    assert (
        sizes.total() == len(ROWS)
        and max(sizes.values()) < 1.5 * len(ROWS) / num_groups
    )


def test_shard_part_sizes_are_bounded(spark, tmp_path_factory):
    corpus = ShardedCorpus.create(
        documents(spark, ROWS),
        lit(0),
        tmp_path_factory.mktemp("parts"),
        part_bytes=40_000,
    )
    assert max(part.bytes for part in corpus.parts) < 1.5 * 40_000
    assert_same_rows(corpus.read().select("document.doc_id", "document.text"), ROWS)


def test_token_shards_are_bounded_and_ordered(spark, tokenizer, tmp_path_factory):
    session = new_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    store_dir = tmp_path_factory.mktemp("tokens")
    store = TokenStore(session, store_dir)
    store.write(documents(session, ROWS), tokenizer)
    expected = [
        (doc_id, len(ids))
        for (doc_id, _), ids in zip(ROWS, reference_token_ids(text for _, text in ROWS))
    ]
    assert (
        store.read().orderBy("start").select("doc_id", "n_tokens").collect() == expected
    )
    token_counts = [
        shard.n_tokens
        for shard in session.read.parquet(f"{store_dir}/manifest").collect()
    ]
    assert max(token_counts) < sum(token_counts) / 5
