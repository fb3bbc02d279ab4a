from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.llm.corpus import read_table
from loadbay.llm.queries import hash_sharding
from loadbay.llm.sharding import assign_shards, choose_shard_bytes, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text


def brute_force(df, max_bytes):
    """Compute the expected shards by splitting oversized buckets one hash bit at a time."""
    hashed_rows = df.selectExpr(
        "doc_id", "text", "xxhash64(doc_id, coalesce(text, ''))"
    ).collect()
    rows = [
        (f"{h % 2**64:064b}", doc_id, len((t or "").encode()))
        for doc_id, t, h in hashed_rows
    ]
    stack, expected = [("", rows)], Counter()
    while stack:
        prefix, bucket = stack.pop()
        total_bytes = sum(size for *_, size in bucket)
        if total_bytes > max_bytes and len({bits for bits, *_ in bucket}) > 1:
            children = (prefix + "0", prefix + "1")
            stack += [
                (child, [r for r in bucket if r[0].startswith(child)])
                for child in children
            ]
        else:
            shard = (f"s{prefix}", total_bytes, len(bucket), total_bytes > max_bytes)
            expected.update((doc_id, size, *shard) for _, doc_id, size in bucket)
    return expected


def test_sample_corpus_matches_brute_force_with_automatic_shard_size(spark, corpus_dir):
    input_df = read_table(spark, corpus_dir)
    result_df = hash_sharding(spark, corpus_dir)
    assert collect_multiset(result_df) == brute_force(
        input_df, choose_shard_bytes(input_df)
    )
    assert len(collect_multiset(result_df, "shard")) >= 10


@pytest.mark.parametrize("limit", [100_000, 6000])
def test_only_oversized_buckets_split(spark, corpus_dir, limit):
    input_df = read_table(spark, corpus_dir)
    assert collect_multiset(assign_shards(input_df, limit)) == brute_force(
        input_df, limit
    )


def test_edge_cases_long_texts_and_duplicate_rows(documents):
    input_df = documents(
        [*EDGE_CASE_ROWS, (1, generate_text(1, 50_000)), *[(2, "again")] * 30]
    )
    result_df = assign_shards(input_df, 100)
    assert collect_multiset(result_df) == brute_force(input_df, 100)
    assert set(collect_multiset(result_df.where("oversized"), "doc_id")) == {(1,), (2,)}


def test_writes_one_file_per_shard_within_size_limit(spark, documents, tmp_path):
    input_df = documents(
        [*EDGE_CASE_ROWS, *((n, "the same text " * 10) for n in range(200))]
    )
    write_shards(input_df, str(tmp_path / "shards"), 5000)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df.select("document.*")) == collect_multiset(
        input_df
    )
    sizes = (
        written_df.groupBy("shard")
        .agg(F.sum(F.octet_length("document.text")))
        .collect()
    )
    assert max(size for _, size in sizes) <= 5000
    assert len(written_df.inputFiles()) == len(sizes)


def test_empty_table(documents):
    assert assign_shards(documents([])).collect() == []
