from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadbay.llm.line_dedup import (
    ChunkingConfig,
    chunk_documents,
    remove_repeated_chunks,
)
from loadbay.llm.queries import line_dedup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    uses_python_udf,
)

OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_lines_removed")


def extract_line_windows(text, length):
    """Return the lines, the non-blank line indices, and each sliding window with its line range."""
    lines = (text or "").split("\n")
    non_blank = [
        line_idx for line_idx, line in enumerate(lines) if line.encode().strip()
    ]
    spans = [
        range(first, last + 1)
        for first, last in zip(non_blank, non_blank[length - 1 :])
    ]
    return (
        lines,
        non_blank,
        [(tuple(lines[span.start : span.stop]), span) for span in spans],
    )


def brute_force(rows, keep_first=True, length=2):
    occurrences = defaultdict(list)
    for row_idx, (doc_id, text, *_) in enumerate(rows):
        for window, span in extract_line_windows(text, length)[2]:
            occurrences[window].append(
                (doc_id is None, doc_id or 0, row_idx, span.start)
            )
    expected = Counter()
    for row_idx, (doc_id, text, *_) in enumerate(rows):
        lines, _, windows = extract_line_windows(text, length)
        removed_indices = {
            line_idx
            for window, span in windows
            if len(occurrences[window]) > 1
            and not (
                keep_first and min(occurrences[window])[2:] == (row_idx, span.start)
            )
            for line_idx in span
        }
        kept_lines = [
            line
            for line_idx, line in enumerate(lines)
            if line_idx not in removed_indices
        ]
        expected[doc_id, "\n".join(kept_lines), len(lines), len(removed_indices)] += 1
    return expected


def lines(prefix, count):
    return "\n".join(f"{prefix}.{n} {generate_text(0, 3)}" for n in range(count))


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    result_df = line_dedup(spark, corpus_dir)
    assert not uses_python_udf(result_df)
    assert collect_multiset(result_df, *OUTPUT_COLUMNS) == brute_force(corpus)


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_cases_long_texts_and_skewed_keys(documents, keep_first):
    block = lines(1, 40)
    rows = [
        *EDGE_CASE_ROWS,
        (None, block),
        (1, "\n" * 30),
        (2, "\n" * 30),
        (3, lines(3, 9)),
    ]
    rows += [
        (3, lines(3, 9)),
        (4, "\n".join(f"row {n % 20_000}" for n in range(40_000))),
    ]
    rows += [(n, f"{lines(n, n % 5)}\n{block}") for n in range(10, 200)]
    result_df = remove_repeated_chunks(documents(rows), keep_first=keep_first)
    assert collect_multiset(result_df, *OUTPUT_COLUMNS) == brute_force(rows, keep_first)


def test_removes_shifted_block_by_chunk_and_its_edges_by_line(documents):
    rows = [(n, f"{lines(n, n)}\n{lines('block', 100)}") for n in range(1, 12)]
    first_row, *other_rows = (
        remove_repeated_chunks(documents(rows)).sort("doc_id").collect()
    )
    (_, first_chunks), *chunked_rows = (
        chunk_documents(documents(rows)).sort("doc_id").collect()
    )
    assert first_row.n_lines_removed == 0 and first_row.n_chunks == len(first_chunks)
    seen = set(first_chunks)
    for row, (_, chunks) in zip(other_rows, chunked_rows, strict=True):
        duplicate_sizes = [
            chunk.count("\n") + 1 for chunk in chunks if chunk in seen and "\n" in chunk
        ]
        assert (row.n_lines_removed, row.n_chunks_removed) == (
            100,
            len(duplicate_sizes),
        )
        assert row.n_edge_lines == 100 - sum(duplicate_sizes) < 25
        seen.update(chunks)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(chunk_lines=8, window_lines=4)]
)
def test_inserted_line_changes_only_nearby_chunk_boundaries(documents, chunking):
    base_lines = lines("block", 1000).split("\n")
    rows = [
        (pos, "\n".join([*base_lines[:pos], "new", *base_lines[pos:]]))
        for pos in (0, 1, 500, 1000)
    ]
    chunks_by_pos = dict(chunk_documents(documents(rows), chunking).collect())
    boundaries = {
        pos: {chunk.rpartition("\n")[2] for chunk in chunks}
        for pos, chunks in chunks_by_pos.items()
    }
    assert len(chunks_by_pos[1000]) == pytest.approx(
        1000 / chunking.chunk_lines, rel=0.2
    )
    for pos, text in rows:
        assert "\n".join(chunks_by_pos[pos]) == text
        assert boundaries[pos] ^ boundaries[1000] <= {
            "new",
            base_lines[-1],
            *base_lines[pos:][: chunking.window_lines - 1],
        }


def test_removes_duplicate_multiline_passages_and_keeps_single_lines(documents):
    rows, expected = [], Counter()
    for n in range(80):
        passage = lines(n, 1 + n % 8)
        prefix = lines(f"a{n}", 1 + n % 3)
        suffix = f"below {n}"
        rows += [
            (n, f"head {n}\n{passage}\nafter {n}"),
            (100 + n, f"{prefix}\n{passage}\n{suffix}"),
        ]
        expected.update(
            [rows[-2], (100 + n, f"{prefix}\n{suffix}") if n % 8 else rows[-1]]
        )
    assert (
        collect_multiset(remove_repeated_chunks(documents(rows)), "doc_id", "text")
        == expected
    )


def test_resolves_hash_collisions_by_comparing_bytes(documents, monkeypatch):
    monkeypatch.setattr("loadbay.llm.line_dedup._run_hash", F.length)
    texts = ["a\n\nb\nc\nd", "x\n\na\n\nb\nc\n", "a\nb\n\nc\ne", "c\nd", "b\nc\ne"]
    rows = list(enumerate(texts))
    result_df = remove_repeated_chunks(documents(rows), min_lines=3)
    assert collect_multiset(result_df, *OUTPUT_COLUMNS) == brute_force(rows, length=3)


def test_empty_table(documents):
    assert remove_repeated_chunks(documents([])).collect() == []
