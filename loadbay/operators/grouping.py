"""Group-by helpers that use partial aggregation before the shuffle to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by `keys` and compute the given SQL aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, aggregates))


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    *aggregates: str,
) -> DataFrame:
    """Return `columns` of the row with the lowest non-null `order_by` per key, plus aggregates."""
    return _select_row_per_key("min_by", df, keys, order_by, columns, aggregates)


def last_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    *aggregates: str,
) -> DataFrame:
    """Return `columns` of the row with the highest non-null `order_by` per key, plus aggregates."""
    return _select_row_per_key("max_by", df, keys, order_by, columns, aggregates)


def _select_row_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    aggregates: Sequence[str],
) -> DataFrame:
    row_sql = f"{agg_func}(struct({', '.join(columns)}), {order_by}) AS picked"
    return (
        aggregate_by_key(df, keys, row_sql, *aggregates)
        .selectExpr("*", "picked.*")
        .drop("picked")
    )
