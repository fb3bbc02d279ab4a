"""Tables bucketed by key for fast point lookups and shuffle-free joins.

Each bucket is sorted by key and written in small row groups with bloom filters, so a filter on the
key reads a single row group from a single bucket. Skewed keys with too many rows for one task are
stored separately and read as a regular, unbucketed table.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import quoted
from loadbay.operators.hot_keys import find_hot_keys
from loadbay.operators.sizing import MIN_BYTES_PER_TASK, input_bytes
from loadbay.plans.together import run_concurrently
from loadbay.sources.schemas import Table
from loadbay.sources.warehouse import Warehouse

# Parquet row group size: the minimum number of bytes a lookup reads from each table.
ROW_GROUP_BYTES = "spark.loadbay.rowGroupBytes"
DEFAULT_ROW_GROUP_BYTES = 4 * 2**20

BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 2**16
LAYOUT_LOCK_TIMEOUT_SECONDS = 600

_LAYOUT_SCHEMA = "name string, key string, columns string, buckets int, folder string, crowded boolean"


class Keyed(NamedTuple):
    """A stored table split into `bucketed` rows and, if any, rows with skewed keys (`crowded`)."""

    bucketed: DataFrame
    crowded: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The union of the bucketed and skewed rows."""
        return apply_by_key(lambda df: df, self)

    def where(self, condition: Column) -> "Keyed":
        """Filter rows by `condition`, preserving the bucketing."""
        return Keyed(*(None if df is None else df.where(condition) for df in self))


def apply_by_key(transform: Callable[..., DataFrame], *tables: Keyed) -> DataFrame:
    """Apply `transform` to the bucketed and skewed rows separately and union the results.

    The tables must be stored under the same key, and `transform` must process each key
    independently. Joins and aggregations on that key shuffle only the rows with skewed keys.
    """
    results = [transform(*dfs) for dfs in zip(*tables) if dfs[0] is not None]
    return reduce(DataFrame.union, results)


class KeyedStore:
    """A group of bucketed tables in the warehouse store that are replaced atomically."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse, self._name = warehouse, name
        self._layout = warehouse.stored(Table(name, ("name",), _LAYOUT_SCHEMA))
        self._root = f"{warehouse.store_dir}/{name}_files"

    def is_new(self) -> bool:
        """Return True if nothing has been loaded yet."""
        return self._layout.is_new()

    def replace(self, **tables_by_key: Mapping[str, DataFrame]) -> None:
        """Write the named tables bucketed by their key column, replacing all existing tables."""
        spark = self._warehouse.spark
        entries = []
        writes = []
        for key, tables in tables_by_key.items():
            buckets = _compute_bucket_count(
                spark, max(map(input_bytes, tables.values()))
            )
            skew_conditions = [
                hot_keys.test
                for df in tables.values()
                if (hot_keys := find_hot_keys(df, [key]))
            ]
            for name, df in tables.items():
                folder = f"{name}-{uuid4().hex[:16]}"
                path = f"{self._root}/{folder}"
                is_skewed = reduce(or_, skew_conditions, F.lit(False))
                writes.append(
                    partial(_write_buckets, df.where(~is_skewed), path, key, buckets)
                )
                if skew_conditions:
                    writes.append(
                        partial(_write_skewed_rows, df.where(is_skewed), path, key)
                    )
                schema_ddl = ", ".join(map(" ".join, df.dtypes))
                entries.append(
                    (name, key, schema_ddl, buckets, folder, bool(skew_conditions))
                )
        run_concurrently(spark, *writes)
        layout_expr = F.inline(
            F.array(*(F.struct(*map(F.lit, entry)) for entry in entries))
        )
        layout_columns = self._layout.read().columns
        with self._warehouse.lock(self._name, LAYOUT_LOCK_TIMEOUT_SECONDS):
            self._layout.replace(
                spark.range(0, 1, 1, 1).select(layout_expr).toDF(*layout_columns)
            )

    def tables(self) -> dict[str, Keyed]:
        """Return the latest load's tables. They need no catalog, so any session can read them."""
        spark, tables_by_name = self._warehouse.spark, {}
        for (
            name,
            key,
            schema_ddl,
            buckets,
            folder,
            has_skew,
        ) in self._layout.read().collect():
            path = f"{self._root}/{folder}"
            table_name = _generate_table_name()
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({key}) "
                f"SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION {quoted(path + '/buckets')}"
            )
            skewed_df = (
                spark.read.schema(schema_ddl).parquet(f"{path}/crowded")
                if has_skew
                else None
            )
            tables_by_name[name] = Keyed(spark.table(table_name), skewed_df)
            _drop_external_table(spark, table_name)
        return tables_by_name


def _compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    return min(max(math.ceil(size_bytes / BUCKET_BYTES), parallelism, 2), MAX_BUCKETS)


def _write_buckets(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    spark = rows.sparkSession
    table_name = _generate_table_name()
    options = {
        "path": f"{path}/buckets",
        "parquet.block.size": spark.conf.get(
            ROW_GROUP_BYTES, str(DEFAULT_ROW_GROUP_BYTES)
        ),
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.format("parquet").options(**options).saveAsTable(table_name)
    _drop_external_table(spark, table_name)


def _write_skewed_rows(rows: DataFrame, path: str, key: str) -> None:
    rows.hint("rebalance").sortWithinPartitions(key).write.parquet(f"{path}/crowded")


def _generate_table_name() -> str:
    return f"loadbay_{uuid4().hex}"


def _drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table from the catalog; its files and existing DataFrames remain usable."""
    spark.sql(f"DROP TABLE {table_name}")
