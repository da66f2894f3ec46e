"""Encode sorted hashes as compact messages, one per key-range owner.

Deltas between sorted random keys are geometrically distributed, so Golomb coding is optimal: each delta
is divided by a power of 256, with the quotient stored in unary and the remainder as raw bytes. Counts
use Elias gamma coding. Every function processes many messages at once, delimited by offsets (*bounds*).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nightledger.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    get_segment_positions,
    reduce_segments,
    find_run_bounds,
)

KEY_COLUMNS = "owner bigint, quotients binary, remainders binary"
COUNT_COLUMNS = "magnitudes binary, mantissas binary"


@dataclass(frozen=True)
class KeySpace:
    """Keys taken from the leading ``bits`` of 64-bit hashes, partitioned into ``owners`` equal ranges."""

    bits: int
    remainder_bytes: int
    owners: int

    @classmethod
    def sized(cls, keys: int, senders: int, owners: int, spare_bits: int) -> KeySpace:
        """Create a space where a key collides with any of ``keys`` others with probability below ``2 ** -spare_bits``.

        Key width is capped at 63 bits regardless of the arguments.
        """
        quotient_bits = (keys // senders + 1).bit_length()
        remainder_bytes = min(
            math.ceil((math.log2(senders) + spare_bits) / 8), (63 - quotient_bits) // 8
        )
        return cls(quotient_bits + 8 * remainder_bytes, remainder_bytes, owners)

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def encode(self, sorted_keys: np.ndarray) -> tuple[dict[str, pa.Array], np.ndarray]:
        """Encode one message per owner that has keys. Return the :data:`KEY_COLUMNS` and each message's key bounds."""
        owners, range_offsets = np.divmod(sorted_keys, self._range)
        bounds = find_run_bounds(owners)
        deltas = np.diff(sorted_keys, prepend=0).astype("<i8", copy=False)
        deltas[bounds[:-1]] = range_offsets[bounds[:-1]]
        remainders = (
            deltas.view(np.uint8).reshape(-1, 8)[:, : self.remainder_bytes].ravel()
        )
        return {
            "owner": pa.array(owners[bounds[:-1]]),
            "quotients": _encode_unary(deltas >> 8 * self.remainder_bytes, bounds),
            "remainders": to_binary_array(remainders, bounds * self.remainder_bytes),
        }, bounds

    def decode(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated keys of all messages and each message's key bounds."""
        quotients, bounds = _decode_unary(messages["quotients"])
        deltas = (quotients << 8 * self.remainder_bytes).astype("<i8", copy=False)
        remainders = flatten_bytes(messages["remainders"])[0].reshape(
            len(deltas), self.remainder_bytes
        )
        deltas.view(np.uint8).reshape(-1, 8)[:, : self.remainder_bytes] = remainders
        prefix_sums = lengths_to_bounds(deltas)
        range_starts = messages["owner"].to_numpy() * self._range
        return (
            prefix_sums[1:]
            + np.repeat(range_starts - prefix_sums[bounds[:-1]], np.diff(bounds)),
            bounds,
        )

    @property
    def _range(self) -> int:
        return min((1 << self.bits) // self.owners + 1, np.iinfo(np.int64).max)


def pack_bits(bits: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of booleans into a bitmap, padded to whole bytes."""
    padded = np.insert(bits, _get_padding_positions(bounds), False)
    return to_binary_array(
        np.packbits(padded), lengths_to_bounds((np.diff(bounds) + 7) // 8)
    )


def unpack_bits(bitmaps: pa.Array | pa.ChunkedArray, bounds: np.ndarray) -> np.ndarray:
    padding = _get_padding_positions(bounds)
    return np.delete(
        np.unpackbits(flatten_bytes(bitmaps)[0]).view(bool),
        padding + np.arange(len(padding)),
    )


def encode_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode positive counts as :data:`COUNT_COLUMNS` using Elias gamma coding. A count of 1 takes one bit."""
    multibit_indices = np.flatnonzero(counts > 1)
    widths = np.zeros(len(counts), np.int8)
    widths[multibit_indices] = np.frexp(counts[multibit_indices])[1] - 1
    bit_bounds = lengths_to_bounds(widths[multibit_indices])
    bits = (
        np.repeat(counts[multibit_indices], widths[multibit_indices])
        >> get_segment_positions(bit_bounds)
        & 1
    )
    mantissas = pack_bits(
        bits.astype(bool), bit_bounds[np.searchsorted(multibit_indices, bounds)]
    )
    return {"magnitudes": _encode_unary(widths, bounds), "mantissas": mantissas}


def decode_counts(messages: pa.Table) -> np.ndarray:
    widths, bounds = _decode_unary(messages["magnitudes"])
    multibit_indices = np.flatnonzero(widths)
    bit_bounds = lengths_to_bounds(widths[multibit_indices])
    bits = unpack_bits(
        messages["mantissas"], bit_bounds[np.searchsorted(multibit_indices, bounds)]
    )
    counts = 1 << widths
    counts[multibit_indices] += reduce_segments(
        np.add, bits << get_segment_positions(bit_bounds), bit_bounds
    )
    return counts


def _get_padding_positions(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(bounds[1:], -np.diff(bounds) % 8)


def _encode_unary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each value n as n zero bits followed by a one bit."""
    bit_bounds = lengths_to_bounds(values + 1)
    bits = np.zeros(bit_bounds[-1] + 1, bool)
    bits[bit_bounds] = True
    return pack_bits(bits[1:], bit_bounds[bounds])


def _decode_unary(codes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode unary messages into values and bounds.

    Messages must be non-empty. The first value of each is counted from that message's first bit.
    """
    data, byte_bounds = flatten_bytes(codes)
    stop_positions = np.flatnonzero(np.unpackbits(data).view(bool))
    bounds = np.searchsorted(stop_positions, 8 * byte_bounds)
    values = np.diff(stop_positions, prepend=0) - 1
    values[bounds[:-1]] = stop_positions[bounds[:-1]] - 8 * byte_bounds[:-1]
    return values, bounds
