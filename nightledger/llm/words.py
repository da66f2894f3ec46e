"""Vectorised word splitting and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nightledger.llm.ragged import lengths_to_bounds, get_segment_positions

# The multipliers of the SplitMix64 finaliser, and its odd increment.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The ``hashes`` and byte ``lengths`` of all words, with the ``bounds`` of each text's words."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | in_range(data, "A", "Z").view(np.uint8) * np.uint8(32)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return ~((data == ord(" ")) | in_range(data, "\t", "\r"))


def find_words(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray | None = None
) -> Words:
    """Split each text into maximal runs of the bytes selected by ``word_mask`` (non-whitespace by default)."""
    word_mask = is_not_space(data) if word_mask is None else word_mask
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return Words(
        _hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, bounds)
    )


def extend_hashes(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return _mix_bits(prefix_hashes * _GOLDEN_GAMMA + next_values)


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words ending at each position. The first ``width - 1`` windows are partial."""
    ngram_hashes = hashes
    for _ in range(width - 1):
        ngram_hashes = np.concatenate(
            [hashes[:1], extend_hashes(ngram_hashes[:-1], hashes[1:])]
        )
    return ngram_hashes


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view where item ``i`` is bytes ``i`` to ``i + 7`` as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64_view(data)
    hashes = (
        _mix_bits(chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    bounds = lengths_to_bounds(num_tail_chunks)
    offsets = 8 * get_segment_positions(bounds) + 8
    remaining = np.repeat(lengths[long_spans], num_tail_chunks) - offsets
    tail_chunks = (
        chunks[np.repeat(starts[long_spans], num_tail_chunks) + offsets]
        & _BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        extend_hashes(_mix_bits(tail_chunks), offsets.view(np.uint64)), bounds[:-1]
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
