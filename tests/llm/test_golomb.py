from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from nightledger.llm.golomb import (
    KeySpace,
    decode_counts,
    encode_counts,
    pack_bits,
    unpack_bits,
)
from nightledger.llm.ragged import lengths_to_bounds


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(1, 2**50))),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 300),
    st.integers(0, 70),
)
def test_decodes_concatenated_messages_from_multiple_senders(
    sender_entries, num_owners, spare_bits
):
    key_space = KeySpace.sized(100, len(sender_entries), num_owners, spare_bits)
    messages = []
    expected = []
    for entries in map(sorted, sender_entries):
        keys = key_space.keys_of(
            np.array([hash_value for hash_value, _ in entries], np.uint64)
        )
        counts = np.array([count for _, count in entries], np.int64)
        encoded_keys, bounds = key_space.encode(keys)
        messages.append(pa.table(encoded_keys | encode_counts(counts, bounds)))
        expected += zip(keys, counts)
    received = pa.concat_tables(messages)
    assert (
        list(zip(key_space.decode(received)[0], decode_counts(received), strict=True))
        == expected
    )
    assert all(0 <= owner < num_owners for owner in received["owner"].to_pylist())


@given(st.lists(st.lists(st.booleans())))
def test_bitmaps_round_trip(sequences):
    bits = np.array(sum(sequences, []), bool)
    bounds = lengths_to_bounds(list(map(len, sequences)))
    assert unpack_bits(pack_bits(bits, bounds), bounds).tolist() == bits.tolist()


def test_encoded_bits_per_key_are_close_to_remainder_width():
    key_space = KeySpace.sized(keys=20_000_000, senders=200, owners=10, spare_bits=8)
    keys = np.sort(
        key_space.keys_of(
            np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
        )
    )
    assert key_space.bits == 33
    assert 8 * pa.table(key_space.encode(keys)[0]).nbytes / len(keys) < 18.5
