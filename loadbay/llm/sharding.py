"""Sharding by extendible hashing: each shard is the shortest hash prefix within the byte limit.

A bucket is split on the next bit only if it is too large, so as a corpus grows, shards that still
fit keep their names and documents. Splitting uses only per-prefix aggregates and resolves several
bits per pass. The texts are shuffled once, and only when they are written.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.corpus import checkpoint, estimate_text_bytes, text_or_empty
from loadbay.operators.joins import join_dimension

SHARD_BYTES = 64 * 2**20
MIN_SHARD_BYTES = 2**18

HASH_BITS = 62
_BITS_PER_PASS = 8
_SHARD_COLUMNS = ("shard", "shard_bytes", "shard_rows", "oversized")


def assign_shards(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `shard`, `shard_bytes`, `shard_rows` and `oversized`.

    A shard's name is "s" followed by its prefix bits. A row's size is the UTF-8 length of its text,
    or zero if the text is null. Rows are hashed by id and text, so duplicate texts, null ids and a
    dominant source do not cause skew. A shard exceeds the limit only if it cannot be split: it
    holds a single oversized text or duplicates of one row. Such rows get a dedicated shard, flagged
    `oversized`. Other columns are ignored. Empty input produces empty output.
    """
    return _plan_shards(documents, shard_bytes)[0]


def write_shards(
    documents: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under `path` and return the `assign_shards` result.

    `path` must not already exist. Files are partitioned into `shard=NAME` directories and store
    each complete input row in a `document` struct.
    """
    assignments_df, lookup_shards = _plan_shards(documents, shard_bytes)
    sharded_df = lookup_shards(
        documents.select(*_hash_and_size(), F.struct("*").alias("document"))
    )
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "hash")
    sorted_df.select("shard", "document").write.partitionBy("shard").parquet(path)
    return assignments_df


def choose_shard_bytes(documents: DataFrame, n_readers: int = 64) -> int:
    """Return `SHARD_BYTES`, halved until the corpus has roughly one shard per reader."""
    bytes_per_reader = max(estimate_text_bytes(documents) // n_readers, MIN_SHARD_BYTES)
    return min(2 ** (bytes_per_reader.bit_length() - 1), SHARD_BYTES)


def _plan_shards(documents: DataFrame, max_bytes: int) -> tuple[DataFrame, Callable]:
    sizes_df = checkpoint(documents.select("doc_id", *_hash_and_size()))
    lookup_shards = _build_shard_lookup(sizes_df, max_bytes)
    return (
        lookup_shards(sizes_df).select("doc_id", "n_bytes", *_SHARD_COLUMNS),
        lookup_shards,
    )


def _hash_and_size() -> list[Column]:
    row_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", text_or_empty()), 64 - HASH_BITS
    )
    return [
        row_hash.alias("hash"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    ]


def _hash_prefix(depth: int | str) -> str:
    return f"shiftright(hash, {HASH_BITS} - {depth})"


def _build_shard_lookup(
    sizes_df: DataFrame, max_bytes: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that looks up each row's shard in a directory indexed by hash prefix.

    The directory has about two slots per shard. Shallower buckets span several slots, while the
    rare deeper ones share a slot, so two large texts with similar hashes cannot inflate its size.
    """
    total_bytes, n_rows = sizes_df.agg(F.sum("n_bytes"), F.count("*")).first()
    global_depth = min(math.ceil((total_bytes or 0) / max_bytes), n_rows).bit_length()
    first_slot = f"shiftright(shiftleft(prefix, {HASH_BITS} - depth), {HASH_BITS - global_depth})"
    slots = f"sequence({first_slot}, {first_slot} + shiftleft(1L, greatest({global_depth} - depth, 0)) - 1)"
    directory_df = checkpoint(
        _split_oversized_buckets(sizes_df, max_bytes, global_depth + 2)
        .withColumn("shard", F.expr("concat('s', lpad(bin(prefix), depth, '0'))"))
        .withColumn("oversized", F.col("shard_bytes") > max_bytes)
        .selectExpr(f"explode({slots}) AS slot", "struct(*) AS bucket")
        .groupBy("slot")
        .agg(F.collect_list("bucket").alias("buckets"))
    )

    def lookup_shards(df: DataFrame) -> DataFrame:
        joined_df = join_dimension(
            df.withColumn("slot", F.expr(_hash_prefix(global_depth))),
            directory_df,
            "slot",
        )
        matching_bucket = (
            f"inline(filter(buckets, b -> b.prefix = {_hash_prefix('b.depth')}))"
        )
        return joined_df.selectExpr(*df.columns, matching_bucket)

    return lookup_shards


def _split_oversized_buckets(
    sizes_df: DataFrame, max_bytes: int, max_depth: int
) -> DataFrame:
    """Split oversized buckets and return the `depth`, `prefix` and size of each leaf bucket."""
    pending_df, min_depth, leaf_dfs = sizes_df, 0, []
    while True:
        buckets_df = checkpoint(
            _compute_bucket_stats(pending_df, min_depth, max_depth, max_bytes)
        )
        leaf_dfs.append(
            buckets_df.where("needed AND NOT splits").drop("needed", "splits")
        )
        oversized_df = buckets_df.where(f"splits AND depth = {max_depth}").select(
            "prefix"
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        prefixed_df = pending_df.withColumn("prefix", F.expr(_hash_prefix(max_depth)))
        pending_df = checkpoint(
            join_dimension(prefixed_df, oversized_df, "prefix", "left_semi")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, HASH_BITS)


def _compute_bucket_stats(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Compute the size of every bucket from `min_depth` to `max_depth`, inclusive.

    `splits` flags buckets that must be split. `needed` flags the root and children of split buckets.
    """
    cells_df = df.groupBy(F.expr(_hash_prefix(max_depth)).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_rows"),
        (F.min("hash") != F.max("hash")).alias("mixed"),
    )
    buckets_df = (
        cells_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            "depth", F.expr(f"shiftright(cell, {max_depth} - depth)").alias("prefix")
        )
        .agg(
            F.sum("n_bytes").alias("shard_bytes"),
            F.sum("n_rows").alias("shard_rows"),
            (F.max("mixed") | (F.count("*") > 1)).alias("mixed"),
        )
    )
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splittable = F.max("mixed").over(sibling_window) | (
        F.count("*").over(sibling_window) > 1
    )
    parent_splits = parent_splittable & (
        F.sum("shard_bytes").over(sibling_window) > max_bytes
    )
    flag_cols = {
        "needed": parent_splits | (F.col("depth") == 0),
        "splits": F.col("mixed") & (F.col("shard_bytes") > max_bytes),
    }
    return buckets_df.withColumns(flag_cols).drop("mixed")
