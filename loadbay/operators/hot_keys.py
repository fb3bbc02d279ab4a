"""Data skew detection: find hot keys that have too many rows for a single task."""

import math
from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.sizing import input_bytes, get_shuffle_partitions
from loadbay.sources.scratch import materialize

# Keys with fewer rows than this threshold are never worth salting.
HOT_KEY_ROWS = "spark.loadbay.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Maximum number of keys to salt. Any other key holds under 0.1% of the rows and joins as usual.
MAX_HOT_KEYS = 1000

# Expected sample size for a key at the threshold, and the approximate minimum stored row size.
SAMPLED_ROWS_PER_HOT_KEY = 200
STORED_BYTES_PER_ROW = 16


class HotKeys(NamedTuple):
    """A predicate matching rows with a hot key, and the number of salt buckets per hot key."""

    test: Column
    slices: int


_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], HotKeys | None]] = (
    WeakKeyDictionary()
)


def may_have_hot_keys(df: DataFrame) -> bool:
    """Return whether the DataFrame's inputs are large enough to contain a hot key."""
    return input_bytes(df) >= _get_hot_key_threshold(df) * STORED_BYTES_PER_ROW


def materialize_for_sampling(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame if it is large enough to be sampled for hot keys."""
    return materialize(df) if may_have_hot_keys(df) else df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with more rows than an average shuffle partition, or None if there are none.

    Counts are estimated from a random sample. They only affect partitioning, so a misclassified
    key costs time but never changes the output. Results are cached per DataFrame and key columns.
    """
    cache = _hot_key_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        cache[tuple(keys)] = (
            _sample_hot_keys(df, keys) if may_have_hot_keys(df) else None
        )
    return cache[tuple(keys)]


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    threshold = _get_hot_key_threshold(df)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    top_key_counts = dict(
        df.select(key_hash.alias("key"))
        .sample(fraction, seed=1)
        .rollup("key")
        .count()
        .where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"), "key")
        .take(MAX_HOT_KEYS + 1)
    )
    avg_partition_rows = top_key_counts.pop(None, 0) / get_shuffle_partitions(df)
    hot_key_counts = {
        key: count
        for key, count in top_key_counts.items()
        if count > avg_partition_rows
    }
    if not hot_key_counts:
        return None
    return HotKeys(
        key_hash.isin(list(hot_key_counts)),
        math.ceil(4 * max(hot_key_counts.values()) / avg_partition_rows),
    )


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
