"""Helpers for reading and comparing job results and persisted tables."""

from collections import Counter

from pyspark.sql import DataFrame

from loadbay.sources.schemas import Table
from loadbay.sources.warehouse import Warehouse


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as a sorted list of tuples, or of scalars for a single column."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns or "*"))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def stored(spark, export, store: str, table: Table) -> DataFrame:
    return Warehouse(spark, export, store).read(table)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    actual_rows = _to_multiset(
        collect_records(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _to_multiset(expected)
    unexpected = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert (
        [dict(row) for row in unexpected[:3]]
        == [dict(row) for row in missing[:3]]
        == []
    )


def _to_multiset(rows: list[dict]) -> Counter:
    return Counter(tuple(sorted(row.items())) for row in rows)
