from __future__ import annotations

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightledger.llm import queries
from nightledger.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_documents,
    pack_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    read_documents,
)
from tests.support import assert_same_rows


def brute_force_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, stop) in enumerate(itertools.pairwise(boundaries)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    np.array(ids[start:stop], "<u4").tobytes(),
                )
            )
    return pieces


def assert_contiguous_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@given(st.lists(st.integers(1, 30)))
def test_every_item_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(itertools.chain(*bins)) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= 30 for items in bins)


def test_swapping_smallest_item_for_pair_uses_fewer_bins_than_greedy():
    lengths = [4, 4, 3, 3, 3, 3]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 10)
    ] == [[4, 3, 3], [4, 3, 3]]


def test_oversized_item_raises():
    with pytest.raises(ValueError, match="1 to 10"):
        list(best_two_fit([11], 10))


@pytest.mark.usefixtures("side_by_side")
def test_splits_packs_and_assembles_edge_case_rows(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + count, " a" * count) for count in (126, 127, 128, 255)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), tokenizer, 128), 128, groups=3
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], brute_force_pieces(rows, 128))
    expected = [
        (
            seq_id,
            [row.doc_id for row in seq],
            [row.offset for row in seq],
            b"".join(row.token_ids for row in seq),
        )
        for seq_id, seq in assert_contiguous_sequences(packed_rows, 128).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


@pytest.mark.usefixtures("side_by_side")
def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


@pytest.mark.usefixtures("side_by_side")
def test_query_packing_overhead_is_under_one_percent(spark, sample):
    packed_rows = queries.pack_training_sequences(spark, sample).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in brute_force_pieces(read_documents(sample), 2048)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        len(assert_contiguous_sequences(packed_rows, 2048))
        < 1.01 * sum(row.length for row in packed_rows) / 2048
    )
