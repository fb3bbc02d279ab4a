import re
from collections import Counter, defaultdict
from importlib.resources import files
from unittest.mock import patch

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadbay.llm.corpus import shard_count
from loadbay.llm.exact_dedup import drop_exact_copies, exact_copies
from loadbay.llm.queries import exact_dedup
from loadbay.llm.radix_trie import RadixTrie
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, sha256

OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text))
            for doc_id in ids
        )
    return expected


def test_sample_corpus_matches_sql(spark, corpus_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(files("loadbay.llm").joinpath("exact_dedup.sql").read_text())
    assert collect_multiset(exact_dedup(spark, corpus_dir)) == Counter(
        expected.fetchall()
    )


def test_edge_cases_long_texts_and_skewed_keys(documents):
    long_text = generate_text(1, 300_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text.replace(" ", "\n ")),
        (3, long_text + "!"),
    ]
    rows += [(doc_id, "a very popular text") for doc_id in range(2000, 1000, -1)]
    assert collect_multiset(
        exact_copies(documents(rows)), *OUTPUT_COLUMNS
    ) == brute_force(rows)


def test_finds_all_duplicates_when_subtrees_spill(spark, documents, tmp_path):
    # The texts are highly compressible, so the first-pass tries receive far more data than fits.
    rows = [(doc_id, f"{doc_id % 150} " + "padding " * 500) for doc_id in range(400)]
    documents(rows).write.parquet(str(tmp_path / "rows"), compression="zstd")
    with patch(
        "loadbay.llm.exact_dedup.shard_count", wraps=shard_count
    ) as shard_count_spy:
        result_df = exact_copies(
            spark.read.parquet(str(tmp_path / "rows")), trie_bytes=100_000
        )
    assert shard_count_spy.call_count > 1
    assert collect_multiset(result_df, *OUTPUT_COLUMNS) == brute_force(rows)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(documents):
    input_df = documents([*EDGE_CASE_ROWS, (7, "tie  here"), (7, "tie here")])
    deduped_df = drop_exact_copies(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert not collect_multiset(deduped_df) - collect_multiset(input_df)
    expected_ids = [-5, 7, 900, 902, 903, 904, 905, 906, 907, 908, 908, None]
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


@pytest.mark.parametrize("operator", [exact_copies, drop_exact_copies])
def test_empty_table(documents, operator):
    assert operator(documents([])).collect() == []


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 9), st.booleans())))
def test_trie_either_retains_or_spills_each_string(steps):
    trie, spilled = RadixTrie(), []
    for text, doc_id, should_spill in steps:
        if not trie.insert(text.encode(), doc_id, 1):
            spilled.append((text.encode(), doc_id, 1))
        spilled += trie.spill() if should_spill else []
    retained = list(trie.terminals())
    assert bool(retained) == bool(steps)
    assert not {text for text, *_ in retained} & {text for text, *_ in spilled}
    for text in {text for text, *_ in steps}:
        entries = [entry for entry in retained + spilled if entry[0] == text.encode()]
        ids = [doc_id for step_text, doc_id, _ in steps if step_text == text]
        assert (min(e[1] for e in entries), sum(e[2] for e in entries)) == (
            min(ids),
            len(ids),
        )
