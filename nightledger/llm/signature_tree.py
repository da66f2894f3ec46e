"""Exact Jaccard similarity join of two bounded collections of sets, by dual traversal of their signature trees.

Each leaf stores one set as a token bitmap. Each internal node stores the OR of its children's bitmaps
and the range of their set sizes. For two nodes, the overlap between their sets is bounded by the overlap
of the nodes' bitmaps and by each node's largest set. If that upper bound misses the threshold even for
their smallest sets, the node pair and all its descendant pairs are pruned. At the leaves the bound is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from nightledger.llm.ragged import get_segment_ids

_FAN_OUT = 4
_WORDS_PER_STEP = 1 << 17


def build_token_bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words per set, with one bit for each token that occurs in at least two sets."""
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    shared_positions = np.flatnonzero(is_shared[inverse])
    bit_indices = (np.cumsum(is_shared) - 1)[inverse[shared_positions]]
    bitmaps = np.zeros((len(bounds) - 1, is_shared.sum() // 64 + 1), np.uint64)
    word_indices = get_segment_ids(bounds)[shared_positions] * bitmaps.shape[1] + (
        bit_indices >> 6
    )
    np.bitwise_or.at(
        bitmaps.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps


class _Nodes(NamedTuple):
    bitmaps: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray


class SignatureTree:
    """A tree over the sets indexed by ``members``. ``levels[0]`` holds the leaves; siblings are contiguous."""

    def __init__(
        self, members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray
    ) -> None:
        # Tokens are numbered in hash order, so similar sets usually share their first nonzero word and sort together.
        first_words = (bitmaps != 0).argmax(axis=1)[members]
        self.members = members[
            np.lexsort((sizes[members], bitmaps[members, first_words], first_words))
        ]
        self.levels = [
            _Nodes(bitmaps[self.members], sizes[self.members], sizes[self.members])
        ]
        while (count := len(self.levels[-1].bitmaps)) > 1:
            reductions = zip((np.bitwise_or, np.minimum, np.maximum), self.levels[-1])
            self.levels.append(
                _Nodes(
                    *(
                        op.reduceat(values, np.arange(0, count, _FAN_OUT))
                        for op, values in reductions
                    )
                )
            )


def find_similar_pairs(
    left: SignatureTree, right: SignatureTree, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of member pairs with similarity >= ``threshold``. A self-join yields each pair once."""
    if left is right and len(left.members) == 1:
        return
    roots = np.zeros(1, np.int64)
    stack = [(len(left.levels) - 1, len(right.levels) - 1, roots, roots)]
    batch_size = _WORDS_PER_STEP // (left.levels[0].bitmaps.shape[1] * _FAN_OUT**2) + 1
    while stack:
        left_height, right_height, lefts, rights = stack.pop()
        is_candidate = _may_reach(
            left.levels[left_height],
            lefts,
            right.levels[right_height],
            rights,
            threshold,
        )
        lefts = lefts[is_candidate]
        rights = rights[is_candidate]
        if not (left_height or right_height):
            yield left.members[lefts], right.members[rights]
            continue
        heights = max(left_height - 1, 0), max(right_height - 1, 0)
        for start in range(0, len(lefts), batch_size):
            batch = slice(start, start + batch_size)
            left_children, right_children = np.broadcast_arrays(
                _get_children(lefts[batch], left_height)[:, :, None],
                _get_children(rights[batch], right_height)[:, None, :],
            )
            is_valid = (left_children < len(left.levels[heights[0]].bitmaps)) & (
                right_children < len(right.levels[heights[1]].bitmaps)
            )
            if left is right:
                is_valid &= (
                    left_children <= right_children
                    if heights[0]
                    else left_children < right_children
                )
            stack.append((*heights, left_children[is_valid], right_children[is_valid]))


def _may_reach(
    left: _Nodes,
    lefts: np.ndarray,
    right: _Nodes,
    rights: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    common_bits = np.bitwise_count(left.bitmaps[lefts] & right.bitmaps[rights]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        common_bits, np.minimum(left.most_size[lefts], right.most_size[rights])
    )
    min_union = left.least_size[lefts] + right.least_size[rights] - max_overlap
    return max_overlap * threshold.denominator >= min_union * threshold.numerator


def _get_children(nodes: np.ndarray, height: int) -> np.ndarray:
    """Return a row of child indices per node. A leaf maps to itself so traversal of the other tree can continue."""
    return nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT) if height else nodes[:, None]
