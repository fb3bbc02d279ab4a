"""Minimizer-based suffix selection and per-bucket suffix sorting.

A text is a sequence of tokens, each `width` bytes wide. A window is a run of tokens of the minimum
repeat length. Its anchor (minimizer) is the position of its smallest n-gram hash, so identical
windows have anchors at the same offset and many adjacent windows share an anchor. Only suffixes
that start at an anchor need to be sorted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)
_WINDOW_BATCH_SIZE = 2**16


class Anchoring(NamedTuple):
    """Anchor settings for windows of `length` tokens, anchored within their first `stride` tokens."""

    length: int
    width: int
    stride: int

    @classmethod
    def widest(cls, length: int, width: int) -> "Anchoring":
        """Return the anchoring with the largest stride, which selects the fewest suffixes."""
        ngram_size = max(32 // width**2, 4) if length * width >= 64 else 8 // width
        return cls(length, width, length - ngram_size + 1)

    @property
    def lead(self) -> int:
        """Prefix length: the number of tokens, starting at an anchor, that all its windows contain."""
        return self.length - self.stride + 1

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (anchor, start, end) for each run of consecutive windows that share an anchor.

        If the stride is below the maximum, each window's anchor shifts back by a multiple of it.
        """
        length, width, stride = self
        widest = self.widest(length, width)
        for offset in range(0, len(text) // width - length + 1, _WINDOW_BATCH_SIZE):
            chunk = text[
                offset * width : (offset + _WINDOW_BATCH_SIZE + length - 1) * width
            ]
            hashes = _ngram_hashes(chunk, widest.lead, width)
            minimizers = hashes & ~_LOW_32_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            covered = 1
            while step := min(covered, widest.stride - covered):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            anchors = (minimizers & _LOW_32_MASK).view(np.int64)
            if stride < widest.stride:
                anchors -= (anchors - np.arange(len(anchors))) // stride * stride
            run_starts = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
            ]
            run_ends = [*run_starts[1:], len(minimizers)]
            for anchor, run_start, run_end in zip(
                anchors[run_starts].tolist(), run_starts, run_ends
            ):
                yield offset + anchor, offset + run_start, offset + run_end - 1 + length


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix whose width is a multiple of eight.

    Implements the three-way radix quicksort of Bentley and Sedgewick (1997) with 8-byte keys.
    All unsorted ranges are partitioned at once; each range is identified by its first rank.
    """
    keys = rows.view(">u8").astype(np.uint64)
    num_rows = len(rows)
    ranks = np.zeros(num_rows, np.int64)
    pivots = np.zeros(num_rows, np.uint64)
    unsorted = np.random.default_rng(0).permutation(num_rows)
    depths = np.zeros(num_rows, np.int64)
    while len(unsorted):
        range_ids = ranks[unsorted]
        key = keys[unsorted, depths]
        pivots[range_ids] = key
        is_less = key < pivots[range_ids]
        is_equal = key == pivots[range_ids]
        num_less = np.bincount(range_ids[is_less], minlength=num_rows)[range_ids]
        num_equal = np.bincount(range_ids[is_equal], minlength=num_rows)[range_ids]
        range_ids += np.where(
            is_less, 0, np.where(is_equal, num_less, num_less + num_equal)
        )
        ranks[unsorted], depths = range_ids, depths + is_equal
        is_tied = (np.bincount(range_ids)[range_ids] > 1) & (depths < keys.shape[1])
        unsorted = unsorted[is_tied]
        depths = depths[is_tied]
    return np.argsort(ranks)


def find_repeated_windows(
    tokens: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, anchoring: Anchoring
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the windows that each fragment shares with another fragment.

    Returns the start and end of each fragment's repeated span, and whether the fragment contains
    the first occurrence of any window.

    `tokens` holds the concatenated fragments, and `anchors` the anchor offset within each. Sorting
    the suffixes at the anchors gives the longest common prefix (LCP) to the right, and sorting the
    reversed prefixes gives it to the left. Two windows are equal if both matches are long enough.
    """
    length, _, stride = anchoring
    starts, ends = np.zeros((2, len(sizes)), np.int64)
    is_first = np.ones(len(sizes), bool)
    padding = length + 8
    padded = np.pad(tokens, padding)
    positions = padding + sizes.cumsum() - sizes + anchors
    order, right_lcp = _sort_suffixes_with_lcp(padded, positions, length)
    shares_prefix = right_lcp >= anchoring.lead
    is_candidate = shares_prefix | np.append(shares_prefix[1:], False)
    order = order[is_candidate]
    right_lcp = right_lcp[is_candidate]
    if not len(order):
        return starts, ends, is_first
    left_order, left_lcp = _sort_suffixes_with_lcp(
        padded[::-1], len(padded) - positions[order], stride
    )
    left_rank = np.argsort(left_order)
    anchors = anchors[order]
    min_anchor_offsets, is_first[order] = anchors - (sizes[order] - length), False
    for anchor_offset in range(stride):
        active = np.flatnonzero(
            (min_anchor_offsets <= anchor_offset) & (anchor_offset <= anchors)
        )
        right_class = np.cumsum(right_lcp < length - anchor_offset)[active]
        left_class = np.cumsum(left_lcp < anchor_offset)[left_rank[active]]
        _, first_indices, window_ids, counts = np.unique(
            right_class << 32 | left_class, True, True, True
        )
        is_first[order[active[first_indices]]] = True
        repeated = active[counts[window_ids] > 1]
        fragment_ids = order[repeated]
        starts[fragment_ids] = anchors[repeated] - anchor_offset
        ends[fragment_ids] = np.maximum(
            ends[fragment_ids], starts[fragment_ids] + length
        )
    return starts, ends, is_first


def _sort_suffixes_with_lcp(
    tokens: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes at `positions` and each one's LCP with its predecessor."""
    rows = np.ascontiguousarray(
        sliding_window_view(tokens, depth + -depth % 8)[positions]
    )
    order = multikey_quicksort(rows.view(np.uint8))
    rows = rows[order]
    mismatches = rows[1:] != rows[:-1]
    return order, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def _ngram_hashes(text: bytes, ngram_size: int, width: int) -> np.ndarray:
    """Hash the n-gram at each position. Its size in bytes must be eight times a power of two."""
    uint64_view = np.ndarray((len(text) - 8) // width + 1, "<u8", text, strides=width)
    hashes = (uint64_view + _HASH_MULTIPLIER) * _HASH_MULTIPLIER
    covered = 8 // width
    while covered < ngram_size:
        left = hashes[:-covered]
        hashes = (left ^ left >> np.uint64(32)) * _HASH_MULTIPLIER + hashes[covered:]
        covered = 2 * covered
    return hashes
