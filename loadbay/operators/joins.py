"""Join helpers that check table size before broadcasting and salt skewed keys."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.hot_keys import find_hot_keys, may_have_hot_keys
from loadbay.operators.sizing import is_auto_broadcast, is_broadcastable
from loadbay.sources.scratch import materialize

# Maximum number of ids in a single broadcast.
IDS_PER_BROADCAST = 2_000_000


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Broadcast join a dimension table if it is small enough, otherwise use a shuffle join.

    If `df` may be skewed, pass the `row_id` columns that `skew_join` should salt hot keys with.
    """
    if is_broadcastable(dimension):
        return df.join(F.broadcast(dimension), keys, how)
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how == "left_semi":
        dimension = dimension.select(*keys).distinct()
    return (
        skew_join(df, dimension, keys, row_id, how)
        if row_id
        else df.join(dimension, keys, how)
    )


def apply_patches(df: DataFrame, patches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite non-key columns with the values, including nulls, from each key's single patch.

    The groupBy tells Catalyst that the keys are unique, so it can eliminate the join from any
    plan that reads none of the patched columns.
    """
    patched_columns = [name for name in patches.columns if name not in keys]
    patches_by_key = patches.groupBy(*keys).agg(
        F.max(F.struct(*patched_columns)).alias("patch")
    )
    updates = {
        name: F.expr(f"IF(patch IS NULL, {name}, patch.{name})")
        for name in patched_columns
    }
    return (
        join_dimension(df, patches_by_key, list(keys))
        .withColumns(updates)
        .select(*df.columns)
    )


def pick_by_id(df: DataFrame, ids: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield batches of the rows matching the numeric ids, without shuffling the wide rows of `df`.

    Each batch broadcasts a bounded range of ids, and its scan skips files outside that range.
    """
    if is_broadcastable(ids):
        yield df.join(F.broadcast(ids.select(key)), key, "left_semi")
        return
    ids = materialize(ids.select(key).distinct())
    id_count, lower_bound, max_id = ids.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    num_batches = math.ceil(id_count / IDS_PER_BROADCAST)
    quantiles = [batch / num_batches for batch in range(1, num_batches)]
    boundaries = (
        ids.agg(F.percentile_approx(key, quantiles, 100 * num_batches)).first()[0]
        if quantiles
        else []
    )
    for upper_bound in [*boundaries, max_id] if id_count else []:
        in_range = F.col(key).between(lower_bound, upper_bound)
        yield df.where(in_range).join(
            F.broadcast(ids.where(in_range)), key, "left_semi"
        )
        lower_bound = upper_bound + 1


def create_keys_df(
    spark: SparkSession, column: str, key_values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame of keys that the optimizer knows is small."""
    return spark.range(1).select(
        F.explode(F.lit(list(key_values)).cast("array<string>")).alias(column)
    )


def filter_by_keys(
    df: DataFrame, column: str, key_values: Sequence | None
) -> DataFrame:
    """Return the rows whose `column` is in `key_values`, or all rows if `key_values` is None."""
    return df if key_values is None else df.where(F.col(column).isin(list(key_values)))


def filter_by_keys_with_placeholders(
    df: DataFrame, column: str, key_values: Sequence[str] | None
) -> DataFrame:
    """Apply `filter_by_keys` and add a placeholder row per key, so unmatched keys still appear."""
    if key_values is None:
        return df
    placeholders = create_keys_df(df.sparkSession, column, key_values)
    return filter_by_keys(df, column, key_values).unionByName(
        placeholders, allowMissingColumns=True
    )


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune the rows that a later join with `keys_df` would drop, if that needs no shuffle."""
    if not is_broadcastable(keys_df):
        return df
    return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a growing lookup table with few rows per key.

    Rows with a hot key are salted by `row_id`, and their lookup rows are replicated to each bucket.
    Adaptive query execution cannot do this: it never splits a join against an aggregate.
    If `df` is expensive to compute, pass a cheaper `keyed_like` DataFrame to sample for hot keys.
    """
    sample_source = df if keyed_like is None else keyed_like
    needs_skew_check = may_have_hot_keys(sample_source) and not is_auto_broadcast(
        lookup_df
    )
    hot_keys = find_hot_keys(sample_source, keys) if needs_skew_check else None
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    num_buckets = F.when(hot_keys.test, hot_keys.slices).otherwise(1)
    salted_df = df.withColumn("salt", F.pmod(F.hash(*row_id), num_buckets))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")
