"""Pack tokenised documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
replaced by two unpacked pieces if that leaves less unused capacity (Friesen and Langston, 1991).
Pieces are hash-partitioned into groups of bounded size, which are packed independently. Each group
is a representative sample of piece lengths, so the overhead is about half a sequence per group.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.documents import (
    DOC_ID,
    measure_corpus,
    release_memory,
    broadcast_model,
    salt_skewed_ids,
)
from nightledger.llm.ragged import (
    to_binary_array,
    iter_bounded_slices,
    lengths_to_bounds,
    flatten_bytes,
    get_segment_ids,
    get_segment_positions,
)
from nightledger.llm.tokenizing import (
    ID_TYPE,
    SLICE_BYTES,
    VALID_TEXT,
    DocumentTokenizer,
)
from nightledger.operators.frames import aggregate

SEQUENCE_TOKENS = 2048
_PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, serial bigint"
_PIECES_PER_GROUP = 16_000


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    payload: str = "token_ids",
) -> DataFrame:
    """Split documents with :func:`split_into_pieces`, then pack them into sequences with :func:`pack_pieces`.

    ``payload`` is a SQL expression for the data shuffled with each piece: its token IDs or just their digest.
    """
    corpus_size = measure_corpus(docs)
    max_pieces = corpus_size.documents + corpus_size.text_bytes // capacity
    pieces = split_into_pieces(docs, tokenizer, capacity).selectExpr(
        "doc_id", "piece", "start", "length", payload, "serial"
    )
    return pack_pieces(pieces, capacity, max_pieces // _PIECES_PER_GROUP + 1)


def split_into_pieces(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each text in full, splitting it into pieces only if it exceeds ``capacity`` tokens.

    Returns (doc_id, piece, start, length, token_ids, serial). The first piece holds the remainder and
    the others are full. A null or empty text produces one piece containing the end-of-text token. Null
    IDs and duplicate rows are processed like any other row, with ``serial`` as a salt when they are
    heavily skewed. Other columns are ignored, and empty input produces an empty result.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"], SLICE_BYTES):
                yield _build_piece_batch(
                    batch[row_slice],
                    broadcast_tokenizer.value.encode(batch["text"][row_slice]),
                    capacity,
                )
                release_memory()

    return salt_skewed_ids(docs.selectExpr(DOC_ID, f"{VALID_TEXT} AS text")).mapInArrow(
        split_batches, _PIECE_COLUMNS
    )


def _build_piece_batch(
    docs: pa.RecordBatch, packed_ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    token_bytes, byte_bounds = flatten_bytes(packed_ids)
    token_counts = np.diff(byte_bounds) // ID_TYPE.itemsize
    piece_counts = -(-token_counts // capacity)
    doc_idx = get_segment_ids(lengths_to_bounds(piece_counts))
    piece_idx = get_segment_positions(lengths_to_bounds(piece_counts))
    ends = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": to_binary_array(
                token_bytes.view(ID_TYPE), lengths_to_bounds(lengths)
            ),
            "serial": docs["serial"].take(doc_idx),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each (doc_id, piece, length, serial, ...) row.

    Drops ``serial``. Pieces of equal length are ordered by their column values, so the result is deterministic.
    """
    piece_schema = pieces.drop("serial").schema
    columns = piece_schema.fieldNames()

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.select(columns).sort_by([(name, "ascending") for name in columns])
        lengths = group["length"].to_numpy()
        sequences = list(best_two_fit(lengths.tolist(), capacity))
        order = np.concatenate(sequences)
        bounds = lengths_to_bounds(list(map(len, sequences)))
        token_offsets = lengths_to_bounds(lengths[order])
        packed = group.take(order).append_column(
            "sequence_id", [get_segment_ids(bounds) * groups + key[0].as_py()]
        )
        return packed.append_column(
            "offset",
            [
                token_offsets[:-1]
                - np.repeat(token_offsets[bounds[:-1]], np.diff(bounds))
            ],
        )

    bucketed_df = pieces.selectExpr(
        *columns,
        f"pmod(xxhash64(doc_id, serial, piece, length), {groups}) AS packing_group",
    )
    output_schema = f"{piece_schema.toDDL()}, sequence_id bigint, offset bigint"
    return bucketed_df.groupBy("packing_group").applyInArrow(pack_group, output_schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return (sequence_id, doc_ids, offsets, token_ids) per sequence. List sizes are bounded by the sequence capacity."""
    parts_df = aggregate(
        packed_df,
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS parts",
    )
    concat_expr = (
        "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids"
    )
    return parts_df.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.offset AS offsets", concat_expr
    )


def best_two_fit(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield each bin's item indices. Every length must be between 1 and ``capacity``."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    remaining = _RemainingItems(lengths)
    while remaining.sizes:
        items, free_space = [], capacity
        while size := remaining.largest_within(free_space):
            items.append(remaining.take(size))
            free_space -= size
        min_size = lengths[items[-1]]
        # Skip single-item bins: the item would also be alone in any later bin, so replacing it saves nothing.
        if (
            free_space
            and len(items) > 1
            and sum(pair := remaining.tightest_pair(free_space + min_size)) > min_size
        ):
            replacements = [remaining.take(size) for size in pair]
            remaining.put(min_size, items.pop())
            items += replacements
        yield items


class _RemainingItems:
    """Items not yet assigned to a bin, indexed by size. ``sizes`` lists the distinct remaining sizes, ascending."""

    def __init__(self, lengths: list[int]) -> None:
        self._items: dict[int, list[int]] = defaultdict(list)
        self.sizes: list[int] = []
        for item in reversed(range(len(lengths))):
            self.put(lengths[item], item)

    def put(self, size: int, item: int) -> None:
        if not self._items[size]:
            insort(self.sizes, size)
        self._items[size].append(item)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect_right(self.sizes, size) - 1]
        return self._items[size].pop()

    def largest_within(self, free_space: int) -> int:
        """Return the largest size that fits in ``free_space``, or 0 if none fits."""
        num_fitting = bisect_right(self.sizes, free_space)
        return self.sizes[num_fitting - 1] if num_fitting else 0

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the sizes of the two items that best fill ``free_space``, or an empty tuple if no pair fits."""
        sizes, best_pair = self.sizes, ()
        low, high = 0, bisect_right(sizes, free_space) - 1
        while low < high or low == high and len(self._items[sizes[low]]) > 1:
            pair_size = sizes[low] + sizes[high]
            if pair_size > free_space:
                high = bisect_right(sizes, free_space - sizes[low]) - 1
                continue
            # On ties, prefer the most balanced pair to save the smallest items for small gaps.
            if pair_size >= sum(best_pair):
                best_pair = (sizes[high], sizes[low])
            low += 1
        return best_pair
