"""Byte-level BPE encoding and decoding, using a bucket priority queue with a hierarchical bitmap.

Each mergeable pair of adjacent tokens is queued in the bucket for its rank, a linked list of
positions. Three levels of 64-bit words track the non-empty buckets, so three find-first-set
operations locate the next rank. Merging never searches a bucket: stale entries are skipped when
dequeued (lazy deletion). A pre-token of n bytes therefore takes about n steps, versus n^2 for rescanning.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from nightledger.llm.documents import DOC_ID, sliced_udf
from nightledger.llm.ragged import (
    to_binary_array,
    iter_bounded_slices,
    flatten_bytes,
    find_run_bounds,
)
from nightledger.llm.tokenizing import ID_TYPE, SLICE_BYTES, VALID_TEXT, WordCache

# The GPT-2 split pattern. Each match is a pre-token, and merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_RANKS = 64**3
# Short pre-tokens share a queue to amortize the cost of finding the next rank.
_BYTES_PER_QUEUE = 24_000
_NONE = -1


class RankQueue:
    """A bucket queue of positions keyed by rank, initialized with ``positions[i]`` in bucket ``ranks[i]``."""

    def __init__(
        self, rank_count: int, ranks: np.ndarray, positions: np.ndarray
    ) -> None:
        order = np.argsort(ranks)
        bucket_bounds = find_run_bounds(ranks[order])
        links = np.arange(len(order)) - 1
        links[bucket_bounds[:-1]] = _NONE
        self._positions = positions[order].tolist()
        self._links = links.tolist()
        self._heads = [_NONE] * rank_count
        self._levels = [[0] * 64**2, [0] * 64, [0]]
        for rank, head in zip(
            ranks[order[bucket_bounds[:-1]]].tolist(), (bucket_bounds[1:] - 1).tolist()
        ):
            self._heads[rank] = head
            self._mark(rank)

    def push(self, rank: int, position: int) -> None:
        head = self._heads[rank]
        if head < 0:
            self._mark(rank)
        self._heads[rank] = len(self._links)
        self._links.append(head)
        self._positions.append(position)

    def lowest(self) -> int:
        """Return the lowest rank with entries, or ``_MAX_RANKS`` if the queue is empty."""
        if not self._levels[-1][0]:
            return _MAX_RANKS
        index = 0
        for bitmap in reversed(self._levels):
            word = bitmap[index]
            index = index << 6 | (word & -word).bit_length() - 1
        return index

    def take(self, rank: int) -> list[int]:
        """Drain the bucket for ``rank`` and return its positions in ascending order."""
        positions = self._positions
        links = self._links
        bucket_positions = []
        entry, self._heads[rank] = self._heads[rank], _NONE
        while entry >= 0:
            bucket_positions.append(positions[entry])
            entry = links[entry]
        for bitmap in self._levels:
            bitmap[rank >> 6] ^= 1 << (rank & 63)
            rank >>= 6
            if bitmap[rank]:
                break
        bucket_positions.sort()
        return bucket_positions

    def _mark(self, index: int) -> None:
        for bitmap in self._levels:
            old_word = bitmap[index >> 6]
            bitmap[index >> 6] = old_word | 1 << (index & 63)
            if old_word:
                break
            index >>= 6


class BytePairCodec:
    """A BPE codec that matches tiktoken without special tokens. A token's rank is its ID."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._rank_count = max(ranks.values()) + 1
        if self._rank_count > _MAX_RANKS:
            raise ValueError(f"ranks must be below {_MAX_RANKS}")

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        return self._cache.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value's packed token IDs to bytes. Raise ``ValueError`` for an ID outside the vocabulary."""
        packed, bounds = flatten_bytes(packed_ids)
        ids = packed.view(ID_TYPE)
        tokens = self._tokens.take(np.minimum(ids, self._rank_count))
        if tokens.null_count:
            raise ValueError(
                f"id {ids[tokens.is_null().index(True).as_py()]} is not in the vocabulary"
            )
        data, token_bounds = flatten_bytes(tokens)
        return to_binary_array(data, token_bounds[bounds // ID_TYPE.itemsize])

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        decoded = pa.concat_arrays(
            [self.decode(ids[chunk]) for chunk in iter_bounded_slices(ids, 1 << 20)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by ID, with nulls for unused IDs and a trailing null for out-of-range IDs."""
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(token_by_rank.get, range(self._rank_count + 1)), pa.binary()
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_phrases, np.diff(flatten_bytes(self._tokens)[1]))

    @cached_property
    def _merges(self) -> list[dict[int, int]]:
        """Merge table: ``merges[left][right]`` is the merged token's ID. The extra last entry handles ``_NONE``."""
        merges = [{} for _ in range(self._rank_count + 1)]
        for token, rank in self._ranks.items():
            for split_index in range(1, len(token)):
                if (
                    token[:split_index] in self._ranks
                    and token[split_index:] in self._ranks
                ):
                    merges[self._ranks[token[:split_index]]][
                        self._ranks[token[split_index:]]
                    ] = rank
        return merges

    @cached_property
    def _byte_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Token ID lookup tables for bytes and byte pairs. Value 256 is the pre-token separator and has no ID."""
        byte_ids = [*(self._ranks[bytes([value])] for value in range(256)), _NONE]
        pair_ids = [
            [self._merges[left].get(right, _NONE) for right in byte_ids]
            for left in byte_ids
        ]
        return np.array(byte_ids), np.array(pair_ids)

    def _encode_phrases(self, phrases: list[str]) -> np.ndarray:
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        parts = [np.zeros(0, ID_TYPE)]
        for chunk in iter_bounded_slices(
            pa.array(phrases, pa.string()), _BYTES_PER_QUEUE
        ):
            parts.append(
                self._encode_pre_tokens(
                    [
                        match.encode()
                        for text in phrases[chunk]
                        for match in pre_tokenize(text)
                    ]
                )
            )
        return np.concatenate(parts)

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Encode pre-tokens. An exact vocabulary match is used directly, even if merges would not produce it."""
        vocab_ids = np.array(
            [self._ranks.get(pre_token, _NONE) for pre_token in pre_tokens], np.int64
        )
        pieces = [
            pre_token[:1] if rank >= 0 else pre_token
            for pre_token, rank in zip(pre_tokens, vocab_ids.tolist())
        ]
        data, bounds = flatten_bytes(pa.array(pieces, pa.binary()))
        values = np.insert(data.astype(np.int64), bounds, 256)
        byte_ids, pair_ids = self._byte_tables
        ids = byte_ids[values]
        match_indices = np.flatnonzero(vocab_ids >= 0)
        ids[bounds[match_indices] + match_indices + 1] = vocab_ids[match_indices]
        merged = np.array(
            self._merge(ids.tolist(), pair_ids[values, np.roll(values, -1)])
        )
        return merged[merged >= 0].astype(ID_TYPE)

    def _merge(self, ids: list[int], initial_ranks: np.ndarray) -> list[int]:
        """Apply merges in ascending rank order, leftmost first on ties.

        Each token's ID is stored at the position of its first byte. Its other positions are set to ``_NONE``.
        """
        mergeable = np.flatnonzero(initial_ranks >= 0)
        queue = RankQueue(self._rank_count, initial_ranks[mergeable], mergeable)
        merges = self._merges
        push = queue.push
        pair_ranks = initial_ranks.tolist()
        indices = list(range(-1, len(ids) + 1))
        prev_positions = indices[:-2]
        next_positions = indices[2:]
        # A merge can create a lower-rank pair that preempts the current bucket, so keep unfinished buckets on a stack.
        bucket_stack = []
        while (rank := queue.lowest()) < _MAX_RANKS or bucket_stack:
            if not bucket_stack or rank < bucket_stack[-1][0]:
                bucket_stack.append((rank, iter(queue.take(rank))))
            rank, positions = bucket_stack[-1]
            get_right_rank = merges[rank].get
            for position in positions:
                if pair_ranks[position] != rank:
                    continue
                removed = next_positions[position]
                left = prev_positions[position]
                next_positions[position] = right = next_positions[removed]
                prev_positions[right] = position
                ids[position] = rank
                ids[removed] = pair_ranks[removed] = _NONE
                pair_ranks[left] = left_rank = merges[ids[left]].get(rank, _NONE)
                pair_ranks[position] = right_rank = get_right_rank(ids[right], _NONE)
                if left_rank >= 0:
                    push(left_rank, left)
                if right_rank >= 0:
                    push(right_rank, position)
                if 0 <= left_rank < rank or 0 <= right_rank < rank:
                    break
            else:
                bucket_stack.pop()
        return ids


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode each document's full text as packed token IDs, returning one (doc_id, token_ids) row per input row.

    Null or empty text produces no tokens. Null document IDs and duplicate rows pass through, other
    columns are ignored, and empty input gives an empty result.
    """
    encode_udf = sliced_udf(docs.sparkSession, codec.encode, "binary", SLICE_BYTES)
    return docs.select(expr(DOC_ID), encode_udf(expr(VALID_TEXT)).alias("token_ids"))


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode (doc_id, token_ids) to (doc_id, decoded). The output is binary because tokens may end mid-character."""
    decode_udf = sliced_udf(encoded.sparkSession, codec.decode, "binary", 1 << 20)
    return encoded.select(expr(DOC_ID), decode_udf(col("token_ids")).alias("decoded"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return (doc_id, token_ids, decoded), combining :func:`encode_documents` and :func:`decode_documents` in one pass."""
    round_trip_udf = sliced_udf(
        docs.sparkSession,
        codec.round_trip,
        "token_ids binary, decoded binary",
        SLICE_BYTES,
    )
    return docs.select(
        expr(DOC_ID), round_trip_udf(expr(VALID_TEXT)).alias("coded")
    ).select("doc_id", "coded.*")
