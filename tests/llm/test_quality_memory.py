"""Test that a Python worker's peak memory for n-gram counting is a small multiple of block size."""

import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from loadbay.llm import kneser_ney
from loadbay.llm.ngrams import tokenise_block
from loadbay.llm.words import compute_text_metrics, split_words


def generate_texts(count):
    """Generate texts of 500 numeric tokens each, Zipf-distributed to mimic word frequencies."""
    tokens = np.random.default_rng(1).zipf(1.2, (count, 500)) % 50_000 + 10_000
    return [" ".join(map(str, row)).encode() for row in tokens.tolist()]


def make_block_row(texts):
    with patch.object(
        kneser_ney, "numbered_blocks", lambda batches, _: enumerate(batches)
    ):
        (row,) = kneser_ney._tokenise(
            kneser_ney.PartitionConfig(), [pa.record_batch({"text": texts})]
        )
    return row


def peaks_in_blocks():
    texts = pa.array(generate_texts(5000))
    tracemalloc.start()
    kneser_ney._read_block_ngrams(make_block_row(texts))[1].occurrences(
        2, np.arange(len(texts))
    )
    peak_bytes = (
        pa.default_memory_pool().max_memory(),
        tracemalloc.get_traced_memory()[1],
    )
    return [peak / texts.nbytes for peak in peak_bytes]


def test_peak_memory_is_small_multiple_of_block_size():
    # Arrow's peak memory counter cannot be reset, so measure it in a new process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        arrow_ratio, numpy_ratio = pool.submit(peaks_in_blocks).result()
    assert arrow_ratio < 4 and numpy_ratio < 8, (arrow_ratio, numpy_ratio)


def test_batched_tokenisation_matches_unbatched(monkeypatch):
    texts = pa.array(
        [b"", *generate_texts(9), b" \n", b"a b c " * 2000, b"", b"| a\n| a"]
    )
    unbatched = make_block_row(texts)
    words = split_words(texts)
    monkeypatch.setattr(kneser_ney, "_BYTES_AT_ONCE", 7000)
    assert make_block_row(texts).equals(unbatched)
    (row,) = unbatched.to_pylist()
    assert (row["vocabulary"], row["chain"]) == tokenise_block(words)
    for name, expected in compute_text_metrics(texts, words).items():
        assert [text[name] for text in row["texts"]] == expected.tolist()
