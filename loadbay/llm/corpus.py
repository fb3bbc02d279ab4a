"""Helpers for reading a corpus, building row keys and checkpointing intermediate tables."""

import math
import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.operators.sizing import (
    MIN_BYTES_PER_TASK,
    input_bytes,
    get_shuffle_partitions,
    repartition_small_input,
)
from loadbay.sources.folders import Folder
from loadbay.sources.scratch import materialize, new_scratch_path

ROW_KEY = "row_key struct<id: long, content: long>"
_ROW_KEY_FIELDS = ["id", "content"]

# Approximate ratio of raw to stored text size. Only used to size shuffles; never affects results.
TEXT_COMPRESSION_RATIO = 2

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Readers decode one row group at a time, so use small row groups when rows contain whole blocks.
_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table `name` from `corpus_dir`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def language_column(documents: DataFrame) -> Column:
    """Return the `lang` column, defaulting to "und" if it is null or missing."""
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    return F.coalesce(lang.cast("string"), F.lit("und")).alias("lang")


def row_key(*extra_columns: Column) -> Column:
    """Build a non-null key that distinguishes rows with the same `doc_id` but different text."""
    content_hash = F.xxhash64(text_or_empty(), *extra_columns)
    return F.struct(
        F.xxhash64("doc_id").alias("id"), content_hash.alias("content")
    ).alias("row_key")


def texts(
    documents: DataFrame, *extra_columns: Column | str, kind: str = "binary"
) -> DataFrame:
    """Select `doc_id`, `extra_columns` and `text`, repartitioning small inputs across all cores.

    Row order is deterministic across task retries.
    """
    text = text_or_empty().cast(kind).alias("text")
    rows = repartition_small_input(
        documents.select(F.col("doc_id").cast("long"), *extra_columns, text)
    )
    is_shuffled = "Exchange" in rows._jdf.queryExecution().executedPlan().toString()
    return rows.sortWithinPartitions(*rows.columns) if is_shuffled else rows


def estimate_text_bytes(rows: DataFrame) -> int:
    """Estimate the size of `text` in bytes from input file sizes, falling back to a full scan."""
    if rows.inputFiles() and (stored_bytes := input_bytes(rows)) < 2**62:
        return stored_bytes * TEXT_COMPRESSION_RATIO
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def shard_count(rows: DataFrame, total_bytes: int, shard_bytes: int) -> int:
    """Return a shard count that keeps each shard within `shard_bytes`.

    Uses at least one shard per shuffle partition when the input is large enough to benefit.
    """
    parallelism = min(get_shuffle_partitions(rows), total_bytes // MIN_BYTES_PER_TASK)
    return max(math.ceil(total_bytes / shard_bytes), parallelism, 1)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint directory and clean up upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


class CheckpointStore:
    """Checkpoint storage for rows with large arrays. Each checkpoint can be dropped after use."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_scratch_path(spark, "shelf"))
        self._names: dict[DataFrame, str] = {}

    def put(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Checkpoint the rows and clean up upstream shuffle files, like `checkpoint`."""
        name = self._folder.new_name("table")
        spark = rows.sparkSession
        with freeing_shuffles(spark):
            rows.write.options(**_BLOCK_WRITE_OPTIONS).parquet(
                self._folder / name, None, partition_by
            )
        table = spark.read.schema(rows.schema).parquet(self._folder / name)
        self._names[table] = name
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete the files of a table returned by `put`."""
        self._folder.discard(self._names.pop(table))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_object(rows: DataFrame, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its class definition using the session of `rows`."""
    return rows.sparkSession.sparkContext.broadcast(_SelfContainedPickle(value))


def keep_one_per_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the first row in sort order for each `row_key` in `keys`, preserving all columns."""
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEY_FIELDS).orderBy(_other_columns_json(documents))
    )
    deduplicated = (
        _with_row_key(documents).withColumn("place", row_number).where("place = 1")
    )
    return deduplicated.join(
        keys.select("row_key.*"), _ROW_KEY_FIELDS, "left_semi"
    ).select("document.*")


def drop_rows(
    documents: DataFrame, keys: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Drop rows whose `row_key(*extra_columns)` is in `keys`, preserving all columns."""
    remaining = _with_row_key(documents, *extra_columns).join(
        keys.select("row_key.*"), _ROW_KEY_FIELDS, "left_anti"
    )
    return remaining.select("document.*")


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped object, even where this package cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _with_row_key(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Add the row key fields, nesting the input columns in a struct to avoid name collisions."""
    nested = documents.select(row_key(*extra_columns), F.struct("*").alias("document"))
    return nested.select("row_key.*", "document")


def _other_columns_json(documents: DataFrame) -> Column:
    other_columns = [name for name in documents.columns if name != "text"]
    return F.to_json(F.struct(*(F.col("document")[name] for name in other_columns)))
