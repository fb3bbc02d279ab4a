"""Skew-aware ranking, neighbour lookups and numbering that spread hot keys across tasks.

Non-skewed keys use a regular window. Hot keys are range partitioned, each partition is processed
independently, and one summary row per partition propagates results across partition boundaries.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.hot_keys import find_hot_keys
from loadbay.operators.joins import skew_join
from loadbay.operators.sizing import get_shuffle_partitions
from loadbay.sources.scratch import materialize

NUMBERS_PER_TASK = 100_000


def with_rank(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_id: Sequence[str],
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Add each row's rank within its key as column `name`, with SQL RANK semantics for ties.

    `keys` and `order_by` columns must be non-null. See `skew_join` for `row_id` and `keyed_like`.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    hot_keys = find_hot_keys(df if keyed_like is None else keyed_like, keys)
    if hot_keys is None:
        return df.withColumn(name, rank)

    hot_rows = df.where(hot_keys.test)
    value_counts = _range_partition(
        hot_rows.groupBy(*keys, *order_by).count(), keys, order_by
    )
    partition_counts = value_counts.groupBy(*keys, "slice").agg(
        F.sum("count").alias("count")
    )
    offsets = partition_counts.select(
        *keys, "slice", _count_before(keys, ["slice"]).alias("offset")
    )
    ranks = _with_partition_summary(value_counts, offsets, keys).select(
        *keys,
        *order_by,
        (F.col("offset") + _count_before([*keys, "slice"], order_by) + 1).alias(name),
    )
    ranked = skew_join(hot_rows, ranks, [*keys, *order_by], row_id)
    return df.where(~hot_keys.test).withColumn(name, rank).unionByName(ranked)


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous` and `following`: the key's nearest non-null `value_col` on each side of a row.

    `order_by` must uniquely identify each row with a value, and the `order_by` and `keys` columns
    must be non-null. On a union of two inputs where only one has values, this acts as an as-of
    join without generating candidate pairs.
    """

    def add_neighbours(subset: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return subset.select(
            "*",
            _last_non_null_before(
                value_col, partition_cols, map(F.asc, order_by)
            ).alias("previous"),
            _last_non_null_before(
                value_col, partition_cols, map(F.desc, order_by)
            ).alias("following"),
        )

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return add_neighbours(df, keys)

    partitioned = _range_partition(df.where(hot_keys.test), keys, order_by)
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    boundary_values = partitioned.groupBy(*keys, "slice").agg(
        F.min_by(value_col, sort_key).alias("opening"),
        F.max_by(value_col, sort_key).alias("closing"),
    )
    adjacent_values = boundary_values.select(
        *keys,
        "slice",
        _last_non_null_before("closing", keys, [F.asc("slice")]).alias("before_slice"),
        _last_non_null_before("opening", keys, [F.desc("slice")]).alias("after_slice"),
    )
    hot_result = _with_partition_summary(
        add_neighbours(partitioned, [*keys, "slice"]), adjacent_values, keys
    ).select(
        *df.columns,
        F.coalesce("previous", "before_slice").alias("previous"),
        F.coalesce("following", "after_slice").alias("following"),
    )
    return add_neighbours(df.where(~hot_keys.test), keys).unionByName(hot_result)


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Replace each column in `values` with its running maximum per key."""

    def apply_running_max(
        subset: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return subset.withColumns(
            {column: F.max(column).over(window) for column in values}
        )

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return apply_running_max(df, keys)

    partitioned = _range_partition(df.where(hot_keys.test), keys, order_by)
    partition_max = partitioned.groupBy(*keys, "slice").agg(
        *(F.max(column).alias(column) for column in values)
    )
    prior_max_cols = [
        F.max(column).over(_preceding_rows_window(keys, ["slice"])).alias(column)
        for column in values
    ]
    prior_max = partition_max.select(
        *keys, "slice", F.struct(*prior_max_cols).alias("before")
    )
    hot_result = _with_partition_summary(
        apply_running_max(partitioned, [*keys, "slice"]), prior_max, keys
    ).withColumns({column: F.greatest(column, f"before.{column}") for column in values})
    return apply_running_max(df.where(~hot_keys.test), keys).unionByName(
        hot_result.select(*df.columns)
    )


def asof_join_forward(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_order: Sequence[str],
    *,
    keys: Sequence[str],
    within: str,
    name: str,
) -> DataFrame:
    """Add the first event with matching keys at or after each row's `time_col` as struct `name`.

    `event_order` is the event time column followed by integer tiebreakers. The struct is null if
    no event falls within the SQL interval `within`, or if the row's time or any join key is null.
    """
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    is_joinable = f"{has_key} AND {time_col} IS NOT NULL"
    event_time, *tiebreakers = event_order
    event_fields = ", ".join(column for column in events.columns if column not in keys)
    # Salt with a row hash so that rows sharing a key and time can still be split across partitions.
    left = df.where(is_joinable).selectExpr(
        "*", f"{time_col} AS moment", "0 AS turn", "array(xxhash64(*)) AS tie_break"
    )
    right = events.where(has_key).selectExpr(
        *keys,
        f"{event_time} AS moment",
        "1 AS turn",
        f"CAST(array({', '.join(tiebreakers)}) AS ARRAY<BIGINT>) AS tie_break",
        f"struct({event_fields}) AS event",
    )
    timeline = left.unionByName(right, allowMissingColumns=True)
    match_expr = (
        f"IF(following.{event_time} <= moment + {within}, following, NULL) AS {name}"
    )
    return (
        with_neighbours(timeline, keys, ["moment", "turn", "tie_break"], "event")
        .where("turn = 0")
        .selectExpr(*df.columns, match_expr)
        .unionByName(df.where(f"NOT ({is_joinable})"), allowMissingColumns=True)
    )


def with_surrogate_ids(
    df: DataFrame, name: str, keys: Sequence[str], above: int
) -> DataFrame:
    """Assign IDs greater than `above` to rows with unique `keys`, deterministically across retries.

    Each of n hash buckets assigns every n-th ID, which leaves small gaps but avoids a global sort.
    """
    num_buckets = max_id_offset(df, 1)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return df.withColumn(name, (row_number - 1) * num_buckets + bucket + (above + 1))


def max_id_offset(df: DataFrame, count: int) -> int:
    """Return the largest ID offset that `with_surrogate_ids` can assign for `count` rows."""
    return 4 * get_shuffle_partitions(df) * count


def get_max_value(*numbers: DataFrame) -> int:
    """Return the maximum across single-column DataFrames, with a lower bound of 0."""
    union = reduce(DataFrame.union, numbers).toDF("number")
    return max(union.agg(F.max("number")).first()[0] or 0, 0)


def explode_sequence(df: DataFrame, name: str, count: str) -> DataFrame:
    """Explode each row into rows numbered 1 to `count`, splitting long sequences across tasks."""
    chunk_starts = f"explode(sequence(1L, CAST({count} AS BIGINT), {NUMBERS_PER_TASK}L)) AS run_start"
    chunk = f"sequence(run_start, least(run_start + {NUMBERS_PER_TASK - 1}, {count}))"
    return (
        df.where(f"{count} > 0")
        .selectExpr("*", chunk_starts)
        .repartition(*df.columns, "run_start")
        .selectExpr(*df.columns, f"explode({chunk}) AS {name}")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a range partition ID as `slice`, materialized because the bounds are nondeterministic."""
    partitioned = df.repartitionByRange(get_shuffle_partitions(df), *keys, *order_by)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def _with_partition_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: at most one row per shuffle partition plus one per hot key.
    return df.join(F.broadcast(summary), [*keys, "slice"])


def _preceding_rows_window(keys: Sequence[str], order_by):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _count_before(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.coalesce(
        F.sum("count").over(_preceding_rows_window(keys, order_by)), F.lit(0)
    )


def _last_non_null_before(value_col: str, keys: Sequence[str], order_by) -> Column:
    return F.last(value_col, ignorenulls=True).over(
        _preceding_rows_window(keys, order_by)
    )
