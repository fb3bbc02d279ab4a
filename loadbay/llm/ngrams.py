"""Per-block n-gram counting and surprisal scoring for a Kneser-Ney language model."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.blocks import to_single_row_list
from loadbay.llm.hash_arrays import COUNT_COLUMNS, Columns
from loadbay.llm.words import Words

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BATCH_SIZE = 2**17

# Guards against hash collisions, the only way a known context could have zero backoff mass.
_MIN_BACKOFF_MASS = 1e-9


class CountStats(NamedTuple):
    """Counts of counts (1, 2, 3, 4 and 5+) and the total count for one n-gram order."""

    seen: Sequence[int]
    total: int

    @property
    def discounts(self) -> np.ndarray:
        """The Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
        histogram = self.seen
        if all(histogram[:4]):
            ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
            estimates = [
                k - (k + 1) * ratio * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])

    @property
    def as_context(self) -> Columns:
        """The count columns of the empty context. Only valid for unigram statistics."""
        sums = self.total, *self.seen[:2], sum(self.seen[2:])
        return dict(zip(COUNT_COLUMNS[1:], np.array(sums)[:, None]))


# One entry per order, from unigrams up: count columns for a block's keys, and corpus statistics.
Model = Sequence[tuple[Columns, CountStats]]


def tokenise_block(words: Words) -> tuple[bytes, bytes]:
    """Dictionary-encode a block, returning its vocabulary and token ids as bytes.

    The vocabulary lists space-terminated words by descending frequency. Each text is wrapped in two
    boundary tokens, represented by the empty word with id 0. The ids are stored as byte planes,
    since their high bytes are mostly zero.
    """
    order = np.argsort(
        -np.bincount(words.codes, minlength=len(words.vocabulary)), kind="stable"
    )
    code_to_id = np.empty(len(order), np.int32)
    code_to_id[order] = np.arange(1, len(order) + 1)
    ends = words.counts.cumsum()
    token_ids = np.insert(
        code_to_id[words.codes], np.append(ends - words.counts, ends), 0
    )
    entries = pa.concat_arrays(
        [empty := pa.array([b""]), words.vocabulary.take(order), empty]
    )
    vocabulary = pc.binary_join(to_single_row_list(entries), b" ")[0].as_py()
    return vocabulary, token_ids[:, None].view(np.uint8).T.tobytes()


def hash_vocabulary(vocabulary: bytes) -> np.ndarray:
    """Hash each whole word of a `tokenise_block` vocabulary to 64 bits, eight bytes at a time."""
    ends = np.flatnonzero(np.frombuffer(vocabulary, np.uint8) == ord(" ")) + 1
    lengths = np.diff(ends, prepend=0)
    n_chunks = lengths + 7 >> 3
    first_chunks = n_chunks.cumsum() - n_chunks
    byte_offsets = 8 * (np.arange(n_chunks.sum()) - first_chunks.repeat(n_chunks))
    remaining = lengths.repeat(n_chunks) - byte_offsets
    uint64_view = np.ndarray(len(vocabulary), "<u8", vocabulary + bytes(7), strides=1)
    chunks = uint64_view[ends.repeat(n_chunks) - remaining] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        _mix_hash(_mix_hash(chunks) + remaining.view(np.uint64)), first_chunks
    ).view(np.int64)


class _Positions:
    """Token positions for texts of the given `lengths`, each wrapped in two boundary tokens."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.ends = np.cumsum(lengths + 2)
        self.openings = self.ends - lengths - 2

    @cached_property
    def is_predicted(self) -> np.ndarray:
        """Mask that excludes start-of-text tokens, which only serve as context."""
        return np.bincount(self.openings, minlength=self.ends[-1]) == 0

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each position belongs to."""
        return np.cumsum(~self.is_predicted) - 1

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one position; start-of-text positions keep their own value."""
        shifted = np.roll(values, 1)
        shifted[self.openings] = values[self.openings]
        return shifted

    def by_text(self, key_indices: np.ndarray) -> np.ndarray:
        """Return each position's group id, grouping by text and key index."""
        return np.unique(self.text << 32 | key_indices, return_inverse=True)[1]


class BlockNgrams:
    """The n-grams ending at each position, given `tokenise_block` output and the text `lengths`."""

    def __init__(self, vocabulary: bytes, chain: bytes, lengths: np.ndarray):
        self._vocabulary = hash_vocabulary(vocabulary)
        self._at = _Positions(lengths)
        self._words = (
            np.frombuffer(chain, np.uint8).reshape(4, -1).T.flatten().view(np.int32)
        )

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        keys = word_hashes = self._vocabulary.view(np.uint64)[self._words]
        for _ in range(order - 1):
            keys = self._at.before(keys)
            keys *= _HASH_MULTIPLIER
            keys ^= keys >> np.uint64(29)
            keys += word_hashes
        return keys.view(np.int64)

    def distinct(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct `keys` and each position's index into them."""
        if order > 1:
            return _unique_with_inverse(self.keys(order))
        keys, key_indices = _unique_with_inverse(self._vocabulary)
        return keys, key_indices[self._words]

    def occurrences(
        self, order: int, text_indices: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        """Return the highest-order keys and their counts in the texts at `text_indices`."""
        (keys, key_indices), lengths = self.distinct(order), self._at.lengths
        is_counted = np.isin(np.arange(len(lengths)), text_indices).repeat(lengths + 2)
        is_counted[self._at.openings] = False
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, key_indices[is_counted], 1)
        return keys, {"count": counts}

    def continuations(
        self, order: int, higher_order: Columns
    ) -> tuple[np.ndarray, Columns]:
        """Return a lower order's keys with their continuation and context counts.

        Only the `higher_order` n-grams owned by this block contribute.
        """
        positions = np.empty(len(higher_order["count"]), np.int32)
        key_indices = self.distinct(order + 1)[1]
        positions[key_indices] = np.arange(len(key_indices), dtype=np.int32)
        keys, key_indices = self.distinct(order)
        is_owned = higher_order["owns"] & (higher_order["count"] > 0)
        positions = positions[is_owned]
        counts = higher_order["count"][is_owned]
        contexts = self._at.before(key_indices)[positions]
        sums = {
            "total": counts,
            "once": counts == 1,
            "twice": counts == 2,
            "more": counts > 2,
        }
        sums = {
            n: np.bincount(contexts, c, len(keys)).astype(np.int64)
            for n, c in sums.items()
        }
        return keys, {
            "count": np.bincount(key_indices[positions], minlength=len(keys)),
            **sums,
        }

    def bits(self, model: Model, leave_out: bool, hedge: float) -> np.ndarray:
        """Return each text's surprisal under the full model (row 0) and the unigram model (row 1).

        With `leave_out`, each text's own contribution to the model is subtracted (leave-one-out).
        `hedge` is the weight with which the unigram model is mixed into every probability.
        """
        key_indices = np.stack(
            [self.distinct(order + 1)[1] for order in range(len(model))]
        )
        splits = np.flatnonzero(np.diff(self._at.ends // _POSITION_BATCH_SIZE)) + 1
        batches = zip(
            np.split(self._at.lengths, splits),
            np.hsplit(key_indices, self._at.openings[splits]),
        )
        scores = (
            _compute_surprisal(_Positions(lengths), indices, model, leave_out, hedge)
            for lengths, indices in batches
        )
        return np.hstack(list(scores))


def _compute_surprisal(
    positions: _Positions,
    key_indices: np.ndarray,
    model: Model,
    leave_out: bool,
    hedge: float,
) -> list:
    """Compute per-text surprisal, interpolating discounted estimates from the highest order down.

    `held_out` marks one position for each count that a text contributed to an n-gram: one per
    occurrence at the highest order, and below that one per longer n-gram unique to the text.
    """

    def sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(groups, values)[groups]

    key_indices, group_ids = [np.zeros_like(positions.text), *key_indices], [
        positions.text,
        *map(positions.by_text, key_indices),
    ]
    columns = [model[0][1].as_context, *(ngram_columns for ngram_columns, _ in model)]
    predicted = np.flatnonzero(positions.is_predicted)
    held_out = positions.is_predicted & leave_out
    prob, weight = 0, 1
    for order in range(len(model), 0, -1):
        ngram_groups = group_ids[order]
        last_position = np.full(len(positions.text), -1)
        last_position[ngram_groups[predicted]] = predicted
        is_last_occurrence = last_position[ngram_groups] == np.arange(len(ngram_groups))

        discounts = model[order - 1][1].discounts
        count = columns[order]["count"][key_indices[order]]
        remaining_count = np.maximum(
            count - sum_by_group(ngram_groups, held_out).astype(np.int64), 0
        )
        discount = discounts[np.minimum(remaining_count, 3)]
        discount_delta = (
            discounts[np.minimum(count, 3)] - discount
        ) * is_last_occurrence

        context, context_groups = positions.before(
            key_indices[order - 1]
        ), positions.before(group_ids[order - 1])
        total, *successor_counts = (
            columns[order - 1][name][context] for name in COUNT_COLUMNS[1:]
        )
        backoff_mass = sum(
            map(np.multiply, discounts[1:], successor_counts)
        ) - sum_by_group(context_groups, discount_delta)
        backoff_mass = np.maximum(backoff_mass, _MIN_BACKOFF_MASS)
        total = total - sum_by_group(context_groups, held_out)
        is_known, total = total > 0, np.maximum(total, 1)
        discounted_prob = (remaining_count - discount) * is_known / total
        backoff_weight = np.where(is_known, backoff_mass / total, 1)

        prob, weight = prob + weight * discounted_prob, weight * backoff_weight
        held_out = is_last_occurrence & (remaining_count == 0) & (count > 0)
    uniform_prob = 1 / (sum(model[0][1].seen) + 1)
    unigram_prob = discounted_prob + backoff_weight * uniform_prob
    probs = (1 - hedge) * (
        prob + weight * uniform_prob
    ) + hedge * unigram_prob, unigram_prob
    return [
        np.bincount(positions.text, -np.log2(prob) * positions.is_predicted)
        for prob in probs
    ]


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.unique(keys, return_inverse=True)` using half the memory."""
    sort_order = np.argsort(keys).astype(np.int32)
    keys = keys[sort_order]
    is_first = np.append(True, keys[1:] != keys[:-1])
    keys = keys[is_first]
    inverse = np.empty_like(sort_order)
    inverse[sort_order] = is_first.cumsum(dtype=np.int32) - 1
    return keys, inverse


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for shift in (32, 29):
        values = (values ^ values >> np.uint64(shift)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)
