from __future__ import annotations

import base64
import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import queries
from nightledger.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    RankQueue,
    decode_documents,
    encode_documents,
)
from nightledger.llm.tokenizing import DocumentTokenizer, WordCache, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    read_documents,
)
from tests.support import assert_same_rows

RANK_FILE = get_tokenizer_path(queries.MULTILINGUAL_RANKS)
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, RANK_FILE.read_bytes().splitlines())
}
CODEC = BytePairCodec(RANKS)
CACHED_TOKENIZER = DocumentTokenizer(get_tokenizer_path(queries.TRAINING_TOKENIZER))
# Biased toward characters that the split pattern treats specially.
TRICKY_TEXTS = st.lists(
    st.text("    \n\t\r\x1c\x85\xa0 　 'stlre1٣é漢🙂«.!", max_size=40), min_size=1
)


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODING = build_reference_encoding(RANKS)


def unpack_token_ids(ids: pa.Array) -> list[list[int]]:
    return [np.frombuffer(value, "<u4").tolist() for value in ids.to_pylist()]


@settings(max_examples=150)
@given(TRICKY_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts))
    assert unpack_token_ids(ids) == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert CODEC.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=150)
@given(TRICKY_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(texts):
    expected = [[*ids, 0] for ids in CACHED_TOKENIZER._id_lists(texts)]
    assert unpack_token_ids(CACHED_TOKENIZER.encode(pa.array(texts))) == expected


def test_non_byte_level_tokenizer_encodes_full_texts():
    texts = ["Two  Words\nmore", "", None]
    ids = DocumentTokenizer(get_tokenizer_path("word_bpe_49k.json")).encode(
        pa.array(texts)
    )
    assert unpack_token_ids(ids) == reference_token_ids(texts, "word_bpe_49k.json")


def test_encoding_is_correct_after_cache_eviction():
    cache = WordCache(
        lambda phrases: np.array(list("".join(phrases).encode()), "<u4"),
        np.ones(256, int),
        200,
    )
    for i in range(50):
        text = f"word{i} shared  other{i % 7} "
        assert unpack_token_ids(cache.encode(pa.array([text, None]))) == [
            list(text.encode()),
            [],
        ]


@pytest.mark.parametrize("seed", range(8))
def test_random_merge_ranks_match_tiktoken(seed):
    """With random ranks, a merge often enables a lower-ranked merge, which is rare in trained vocabularies."""
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in itertools.product(b"ab", repeat=length)
    ]
    ranks = dict(
        zip(
            [*(bytes([value]) for value in range(256)), *rng.sample(tokens, 35)],
            itertools.count(),
        )
    )
    texts = [
        "".join(rng.choices("ab ", (9, 6, 1), k=rng.randint(0, 200)))
        for _ in range(100)
    ]
    assert unpack_token_ids(
        BytePairCodec(ranks).encode(pa.array(texts))
    ) == build_reference_encoding(ranks).encode_ordinary_batch(texts)


def test_encodes_500kb_pre_token_without_splitting():
    texts = ["".join(random.Random(0).choices("etaoinsh", k=500_000)), "=" * 200_001]
    ids = CODEC.encode(pa.array(texts))
    assert CODEC.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert unpack_token_ids(ids) == REFERENCE_ENCODING.encode_ordinary_batch(texts)


def test_rank_queue_orders_by_rank_then_position():
    queue = RankQueue(64**3, np.array([70_000, 5, 4096, 5]), np.array([1, 9, 2, 3]))
    queue.push(64**3 - 1, 7)
    queue.push(5, 4)
    popped = [(rank := queue.lowest(), queue.take(rank)) for _ in range(4)]
    assert popped == [(5, [3, 4, 9]), (4096, [2]), (70_000, [1]), (64**3 - 1, [7])]
    assert queue.lowest() == 64**3


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(ValueError, match="60000"):
        CODEC.decode(pa.array([np.array([1, 60_000], "<u4").tobytes()]))
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_documents_round_trip(spark, rows):
    codec = BytePairCodec.from_file(RANK_FILE)
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), codec), codec
    )
    assert_same_rows(
        decoded_df, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


@pytest.mark.usefixtures("side_by_side")
def test_query_matches_tiktoken(spark, sample):
    def compute_count_and_digests(text: str) -> tuple:
        ids = np.array(REFERENCE_ENCODING.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in read_documents(sample)
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, sample), expected)
