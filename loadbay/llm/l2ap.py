"""Threshold similarity joins of integer vectors in one tile (L2AP; Anastasiu and Karypis, 2014).

Each anchor has its own threshold. Its suffix (trailing dimensions) is left out of the inverted
index as long as the suffix norm times the maximum row norm is below the threshold. Partial scores
are accumulated from the posting lists, and a pair is fully scored only if the upper bound given by
both suffix norms reaches the threshold. Bounds are relaxed by more than any rounding error, and
scores are exact, so pruning never changes a result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Each band of dimensions shares a posting list, so one matrix product accumulates the whole band.
BAND_DIMENSIONS = 16

# Fraction of a score window, measured from its upper bound, that each successive pass searches.
THRESHOLD_SCHEDULE = (1 / 8, 1 / 4, 3 / 8, 1 / 2, 1)

_PAIR_BATCH_SIZE = 2**15
_ROUNDING_TOLERANCE = 1e-9


class Window(NamedTuple):
    """An inclusive score range in which to search for an anchor's top-scoring rows."""

    anchor: int
    low: int
    high: int


class Vectors(NamedTuple):
    """Row vectors (`values`) and their suffix norms starting at each dimension (`tails`)."""

    values: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Vectors":
        """Build vectors from the rows of a matrix, precomputing their suffix norms."""
        squares = np.pad(np.square(values.astype(float)), ((0, 0), (0, 1)))
        return cls(values, np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1]))

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors at the given indices."""
        return Vectors(self.values[indices], self.tails[indices])

    @property
    def longest(self) -> float:
        """The maximum L2 norm."""
        return self.tails[:, 0].max()


def reorder_dimensions(
    anchors: np.ndarray, rows: np.ndarray
) -> tuple[Vectors, Vectors]:
    """Sort dimensions by descending norm over the anchors, and cast to the fastest exact dtype."""
    order = np.argsort(-np.square(anchors.astype(float)).sum(axis=0), kind="stable")
    sides = [Vectors.of(side[:, order]) for side in (anchors, rows)]
    max_score = sides[0].longest * sides[1].longest
    exact_dtype = (
        float if max_score < 2**52 else np.int64 if max_score < 2**62 else object
    )
    return tuple(
        side._replace(values=side.values.astype(exact_dtype)) for side in sides
    )


class PrefixIndex:
    """Inverted index of anchor prefixes, valid for rows with a norm of at most `max_row_norm`."""

    def __init__(self, anchors: Vectors, thresholds: np.ndarray, max_row_norm: float):
        self._floors = (
            thresholds - _ROUNDING_TOLERANCE * anchors.tails[:, 0] * max_row_norm
        )
        self.cuts = (anchors.tails[:, :-1] * max_row_norm >= self._floors[:, None]).sum(
            axis=1
        )
        is_indexed = np.arange(anchors.values.shape[1]) < self.cuts[:, None]
        prefixes = np.where(is_indexed, anchors.values, 0)
        self._omitted = anchors.values - prefixes
        self._omitted_norms = anchors.tails[np.arange(len(self.cuts)), self.cuts]
        self._postings = []
        for start in range(0, self.cuts.max(), BAND_DIMENSIONS):
            band = slice(start, start + BAND_DIMENSIONS)
            anchor_ids = np.flatnonzero((prefixes[:, band] != 0).any(axis=1))
            self._postings.append((band, anchor_ids, prefixes[anchor_ids, band]))

    def candidates(self, rows: Vectors, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return anchor, row and partial score of `allowed` pairs that may meet their threshold."""
        partial_scores = np.zeros(allowed.shape, rows.values.dtype)
        for band, band_anchor_ids, weights in self._postings:
            partial_scores[band_anchor_ids] += weights @ rows.values[:, band].T
        upper_bounds = (
            self._omitted_norms[:, None] * rows.tails.T[self.cuts] + partial_scores
        )
        anchor_ids, row_ids = np.nonzero(
            allowed & (upper_bounds >= self._floors[:, None])
        )
        return anchor_ids, row_ids, partial_scores[anchor_ids, row_ids]

    def join(self, rows: Vectors, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return anchor, row and exact score of `allowed` pairs that meet their threshold.

        Results are sorted by anchor.
        """
        anchor_ids, row_ids, scores = self.candidates(rows, allowed)
        suffix = slice(self.cuts.min(), None)
        for start in range(0, len(scores), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            products = (
                self._omitted[anchor_ids[batch], suffix]
                * rows.values[row_ids[batch], suffix]
            )
            scores[batch] += products.sum(axis=1)
        meets_threshold = scores >= self._floors[anchor_ids]
        return (
            anchor_ids[meets_threshold],
            row_ids[meets_threshold],
            scores[meets_threshold],
        )


def find_top_k_per_window(
    anchors: Vectors, windows: list[Window], rows: Vectors, allowed: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (window, row, score) for each window's top `k` `allowed` rows; earlier rows win ties.

    An anchor's threshold starts near the upper bound of its windows and is lowered until each
    window has `k` matches or has been searched down to its lower bound.
    """
    max_scores = anchors.tails[:, 0] * rows.longest * (1 + _ROUNDING_TOLERANCE)
    pending_windows = dict(enumerate(windows))
    for fraction in THRESHOLD_SCHEDULE:
        if not pending_windows:
            return
        thresholds = np.full(len(max_scores), np.inf)
        for anchor, low, high in pending_windows.values():
            upper = min(high, max_scores[anchor])
            lower = max(low, -max_scores[anchor])
            thresholds[anchor] = min(
                thresholds[anchor], (1 - fraction) * upper + fraction * lower
            )
        active_anchors = np.flatnonzero(np.isfinite(thresholds))
        index = PrefixIndex(
            anchors.take(active_anchors), thresholds[active_anchors], rows.longest
        )
        local_anchor_ids, row_ids, scores = index.join(rows, allowed[active_anchors])
        offsets = np.searchsorted(
            active_anchors[local_anchor_ids], np.arange(len(max_scores) + 1)
        )
        for window_id, (anchor, low, high) in list(pending_windows.items()):
            pair_indices = np.arange(offsets[anchor], offsets[anchor + 1])
            in_window = pair_indices[
                (low <= scores[pair_indices]) & (scores[pair_indices] <= high)
            ]
            if len(in_window) >= k or fraction == 1:
                top_k = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
                yield from ((window_id, row_ids[i], int(scores[i])) for i in top_k)
                del pending_windows[window_id]
