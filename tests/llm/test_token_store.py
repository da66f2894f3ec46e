from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from nightledger.llm import queries
from nightledger.llm.token_store import StoreSettings, TokenStore
from nightledger.llm.tokenizing import DocumentTokenizer, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

SHORT_ROWS = [(doc_id, generate_text(doc_id, 15)) for doc_id in reversed(range(1_500))]


def unpack_token_rows(store_rows) -> list[tuple]:
    return [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in store_rows
    ]


@pytest.fixture(scope="module")
def short_store(spark, tokenizer, tmp_path_factory):
    folder = tmp_path_factory.mktemp("short texts")
    TokenStore(spark, folder).write(
        documents(spark, SHORT_ROWS), tokenizer, StoreSettings(shard_bytes=10_000)
    )
    return folder


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=len)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tokenizer, tmp_path_factory, rows
):
    store = TokenStore(spark, tmp_path_factory.mktemp("store"))
    store.write(documents(spark, rows), tokenizer, StoreSettings(shard_bytes=400))
    stored = sorted(store.read().collect(), key=lambda row: row.start)
    assert_same_rows(
        unpack_token_rows(stored),
        zip(
            (doc_id for doc_id, _ in rows),
            reference_token_ids(text for _, text in rows),
        ),
    )
    assert [row.start + row.n_tokens for row in stored] == list(
        itertools.accumulate(row.n_tokens for row in stored)
    )
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in stored]
    assert sort_keys == sorted(sort_keys)


def test_supports_token_ids_wider_than_16_bits(spark, tmp_path_factory):
    store = TokenStore(spark, tmp_path_factory.mktemp("wide"))
    store.write(
        documents(spark, [(1, "")]),
        DocumentTokenizer(get_tokenizer_path(queries.TRAINING_TOKENIZER), 70_000),
    )
    assert unpack_token_rows(store.read().collect()) == [(1, [70_000])]


def test_dictionary_improves_compression_of_short_documents(short_store):
    arrays = [
        np.array(ids, "<u2")
        for ids in reference_token_ids(text for _, text in SHORT_ROWS)
    ]
    baseline_bytes = sum(
        len(zstandard.ZstdCompressor(write_checksum=True).compress(ids))
        for ids in arrays
    )
    frame_bytes = sum(
        shard.stat().st_size for shard in (short_store / "shards").iterdir()
    ) - 25 * len(SHORT_ROWS)
    assert frame_bytes < 0.8 * baseline_bytes


def test_index_lookup_returns_requested_documents(spark, short_store):
    store = TokenStore(spark, short_store)
    assert len(list((short_store / "shards").iterdir())) > 3
    assert_same_rows(
        store.read([7, 8, 10, 1_400, 9_999]),
        store.read().where("doc_id IN (7, 8, 10, 1400)"),
    )
    assert store.read([]).collect() == []


def test_writing_to_existing_store_raises(spark, tokenizer, short_store):
    with pytest.raises(FileExistsError):
        TokenStore(spark, short_store).write(documents(spark, []), tokenizer)


def test_read_ignores_orphan_file_and_rejects_mismatched_dictionary(
    spark, tokenizer, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("damaged")
    store = TokenStore(spark, folder)
    store.write(documents(spark, SHORT_ROWS[:5]), tokenizer)
    # Simulate a partial file left by a failed task attempt, then a mismatched dictionary.
    (folder / "shards" / "half-written.tok").write_bytes(b"NLTO")
    assert store.read().count() == 5
    (folder / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        store.read().collect()


def test_query_matches_reference_tokenizer(spark, sample):
    rows = sorted(read_documents(sample))
    arrays = [
        np.array(ids, "<u4") for ids in reference_token_ids(text for _, text in rows)
    ]
    offsets = itertools.accumulate(map(len, arrays), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, arrays)
    ]
    assert_same_rows(queries.token_store_round_trip(spark, sample), expected)
