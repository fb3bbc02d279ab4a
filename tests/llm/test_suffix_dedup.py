import random
import re
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.corpus import row_key, texts
from loadbay.llm.queries import suffix_dedup
from loadbay.llm.suffix_dedup import (
    _extract_fragments,
    _sample_range_boundaries,
    remove_repeats,
)
from loadbay.llm.suffix_sort import Anchoring, multikey_quicksort
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, sha256


def brute_force(rows, length):
    """Return each row's ID, removed spans and retained bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text, *_ in rows]
    windows = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for row, text, doc_windows in zip(rows, texts, windows):
        removed_mask = np.zeros(len(text), bool)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        expected.append(
            (row[0], tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
        )
    return expected


def assert_matches_brute_force(documents, rows, length, **options):
    result_rows = remove_repeats(documents(rows), length, **options).collect()
    actual = Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in result_rows
    )
    assert actual == Counter(brute_force(rows, length))


def mark_repeated_passages(rows, length):
    """Yield a byte mask for each row, marking repeated n-grams of `length` words."""
    texts = [(text or "").encode() for _, text, *_ in rows]
    ngrams = [
        list(zip(*(text.split()[offset:] for offset in range(length))))
        for text in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for text, doc_ngrams in zip(texts, ngrams):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        starts = (start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1)
        repeated_indices = {start + k for start in starts for k in range(length)}
        mask = np.zeros(len(text), bool)
        for i in repeated_indices:
            mask[word_spans[i][0] : word_spans[i + (i + 1 in repeated_indices)][1]] = (
                True
            )
        yield mask


def compute_expected_report(rows, min_bytes, min_words):
    expected = Counter()
    row_results = zip(
        rows, brute_force(rows, min_bytes), mark_repeated_passages(rows, min_words)
    )
    for (doc_id, text, *_), (_, spans, kept_bytes), removed_mask in row_results:
        data = np.frombuffer((text or "").encode(), np.uint8)
        n_passage_bytes = removed_mask.sum()
        for start, end in spans:
            removed_mask[start:end] = True
        sizes = (len(data), len(data) - len(kept_bytes), len(spans))
        remaining = data[~removed_mask].tobytes()
        expected[
            doc_id,
            *sizes,
            sha256(kept_bytes),
            n_passage_bytes,
            remaining.decode(errors="replace"),
        ] += 1
    return expected


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    assert collect_multiset(suffix_dedup(spark, corpus_dir)) == compute_expected_report(
        corpus, 400, 51
    )


def test_removes_repeated_51_word_passages_regardless_of_size_or_whitespace(
    spark, documents, tmp_path
):
    words = [f"é{n}" for n in range(300)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words)),
        (2, " ".join(["a", *words[:50], "b"])),
    ]
    rows += [
        (3, "\n\t".join(["c", *words[100:151], "d"])),
        (None, " ".join(words[-51:])),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = suffix_dedup(spark, str(tmp_path))
    assert collect_multiset(result_df) == compute_expected_report(rows, 400, 51)
    assert collect_multiset(
        result_df.where("n_passage_bytes > 0"), "doc_id", "n_removed"
    ).keys() == {
        (1, 0),
        (3, 0),
        (None, 0),
    }


def test_edge_case_rows_and_repeats_at_length_threshold(documents):
    ascii_text = generate_text(1, 2000).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (1, ascii_text),
        (2, f"<{ascii_text[:399]}>"),
        (3, f"<{ascii_text[1000:1400]}>"),
        (4, ascii_text[2000:2200]),
        (5, ascii_text[2200:2500]),
        (6, "x" * 400),
        (7, "y" * 401),
        (8, "\0" * 3000),
        (9, generate_text(2, 200) + "é"),
        (None, generate_text(2, 200) + "è"),
        (10, generate_text(3, 200)),
        (10, generate_text(3, 200)),
        (11, generate_text(4, 150) + generate_text(5, 40_000) + generate_text(4, 150)),
    ]
    assert_matches_brute_force(documents, rows, 400)


@pytest.mark.parametrize("length", [8, 21, 100])
def test_shared_prefixes_spanning_multiple_buckets(documents, length):
    rng = random.Random(length)
    boilerplate = generate_text(9, 40)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(12)))

    rows = [
        (n, generate_noise() + boilerplate[: length - 5 + n % 6] + generate_noise())
        for n in range(400)
    ]
    assert_matches_brute_force(documents, rows, length, bucket_bytes=2000)


def test_skewed_prefix_is_balanced_across_range_partitions(documents):
    rows = [
        (n, generate_text(n, 150) if n % 3 else generate_text(0, 150) + f" {n}")
        for n in range(600)
    ]
    chunks_df = texts(documents(rows), row_key()).selectExpr(
        "row_key.*", "0 AS start", "text"
    )
    anchoring = Anchoring.widest(400, 1)
    batch = pa.concat_batches(chunks_df.toArrow().to_batches())
    keys = [key for key, _ in _extract_fragments(anchoring, batch)]
    boundaries = _sample_range_boundaries(chunks_df, len(keys), 40, anchoring)
    partition_sizes = Counter(bisect_right(boundaries, key) for key in keys)
    assert max(Counter(prefix for prefix, _ in keys).values()) >= 200
    assert (
        len(partition_sizes) == 40
        and max(partition_sizes.values()) < 2 * len(keys) / 40 < 200
    )


def test_retry_with_different_row_order_emits_same_fragments():
    input_texts = [
        (generate_text(n % 2, 150) + generate_text(n, 150)).encode() for n in range(9)
    ]
    batch = pa.record_batch(
        {"id": range(9), "content": [0] * 9, "start": [0] * 9, "text": input_texts}
    )
    anchoring = Anchoring.widest(400, 1)
    retried = (
        fragment
        for n in range(9)[::-1]
        for fragment in _extract_fragments(anchoring, batch[n : n + 1])
    )
    assert Counter(retried) == Counter(_extract_fragments(anchoring, batch))


def test_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), min_size=1)
)
def test_multikey_quicksort_sorts(rows):
    matrix = np.repeat(np.array(rows, np.uint8), 8, axis=1)
    assert matrix[multikey_quicksort(matrix)].tolist() == sorted(matrix.tolist())
