"""Vectorised word tokenisation and basic text metrics for a batch of texts."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = b"#*$%&|<>"

_WHITE_SPACE = b" \t\n\v\f\r"

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = _WHITE_SPACE + bytes(range(0x80, 0xC0))


class Words(NamedTuple):
    """A batch's words in order, encoded as indices into `vocabulary`, with word counts per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @property
    def spellings(self) -> list[bytes]:
        """The vocabulary as a list of byte strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> Words:
    """Split binary texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts.view(pa.string()))
    words = tokens.flatten().view(pa.binary())
    text_ids = pc.list_parent_indices(tokens).to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    counts = np.bincount(text_ids[non_empty], minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def concat_words(parts: Sequence[Words]) -> Words:
    """Concatenate tokenised batches, as if `split_words` had run on all their texts in order."""
    encoded = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    code_maps = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(p.vocabulary) for p in parts])
    )
    codes = np.concatenate(
        [code_map[part.codes] for code_map, part in zip(code_maps, parts)]
    )
    return Words(
        encoded.dictionary, codes, np.concatenate([part.counts for part in parts])
    )


def find_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in `text`."""
    is_word_byte = ~np.isin(np.frombuffer(text, np.uint8), list(_WHITE_SPACE))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def compute_text_metrics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `TEXT_METRICS` for each text."""
    byte_metrics = np.array(
        [_compute_byte_metrics(text) for text in texts.to_pylist()], np.int64
    )
    return dict(
        zip(
            TEXT_METRICS,
            [words.counts, *byte_metrics.T, _count_repeated_trigram_words(words)],
        )
    )


def count_non_punctuation_words(words: Words) -> np.ndarray:
    """Count the words in each text, excluding those made up only of ASCII punctuation."""
    trimmed = pc.ascii_trim(words.vocabulary.view(pa.string()), string.punctuation)
    prefix_sums = np.append(
        0, (pc.binary_length(trimmed).to_numpy() > 0)[words.codes].cumsum()
    )
    return np.diff(prefix_sums[words.counts.cumsum()], prepend=0)


def _compute_byte_metrics(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _NON_WORD_CHAR_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    vocab_size = len(words.vocabulary)
    repeat_counts = np.zeros(len(words.counts), np.int64)
    for index, codes in enumerate(np.split(words.codes, words.counts.cumsum()[:-1])):
        bigrams = codes[:-2].astype(np.int64) * vocab_size + codes[1:-1]
        if vocab_size**3 >= 2**63:
            bigrams = np.unique(bigrams, return_inverse=True)[1]
        trigrams = bigrams * vocab_size + codes[2:]
        sorted_trigrams = np.sort(trigrams)
        if len(
            repeated := sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
        ):
            is_repeated = (
                repeated[np.searchsorted(repeated, trigrams) % len(repeated)]
                == trigrams
            )
            repeat_counts[index] = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    return repeat_counts
