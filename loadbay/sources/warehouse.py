"""Data access for one warehouse: a read-only export and a writable store for job output."""

import threading
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from loadbay.operators.joins import apply_patches
from loadbay.sources import schemas
from loadbay.sources.folders import Folder
from loadbay.sources.locks import exclusive
from loadbay.sources.schemas import Table
from loadbay.sources.scratch import new_scratch_path
from loadbay.sources.stored import StoredTable

# Maximum files per micro-batch, so that a backlog is processed in bounded batches.
FILES_PER_BATCH = "spark.loadbay.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1000

# Change listeners per session, each mapped to the store directory it watches.
_followers: WeakKeyDictionary[SparkSession, dict[Callable, str | None]] = (
    WeakKeyDictionary()
)


class SchemaMismatchError(ValueError):
    """Raised when an exported table does not match its declared schema."""


def _make_table_property(table: Table) -> property:
    return property(
        lambda self: self.read(table), doc=f"The current rows of {table.name}."
    )


class Warehouse:
    """The tables exported to `export_dir`, with the changes in `store_dir` applied on read.

    Without a `store_dir`, a job performs a dry run: all writes go to a scratch directory.
    """

    def __init__(
        self, spark: SparkSession, export_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.export_dir = str(export_dir).rstrip("/")
        self._store_dir = store_dir and str(store_dir).rstrip("/")
        self._choosing_store = threading.Lock()

    shipments = _make_table_property(schemas.SHIPMENTS)
    history = _make_table_property(schemas.SHIPMENT_HISTORY)
    cartons = _make_table_property(schemas.CARTONS)
    lines = _make_table_property(schemas.CARTON_LINES)
    scans = _make_table_property(schemas.DOCK_SCANS)
    notices = _make_table_property(schemas.ASN_MESSAGES)
    docs = _make_table_property(schemas.LABEL_DOCS)
    feed = _make_table_property(schemas.COMMAND_FEED)
    messages = _make_table_property(schemas.CARRIER_MESSAGES)
    label_answers = _make_table_property(schemas.LABEL_RESPONSES)
    facilities = _make_table_property(schemas.FACILITIES)
    bom = _make_table_property(schemas.ITEM_BOM)
    setup = _make_table_property(schemas.SETUP_CODES)

    @property
    def store_dir(self) -> str:
        """The directory that jobs write to."""
        with self._choosing_store:
            self._store_dir = self._store_dir or new_scratch_path(self.spark, "store")
        return self._store_dir

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, with any stored changes applied."""
        if not self._store_dir:
            return self.exported(table)
        df = self.stored(table).read()
        if not table.patched or (patches := self.stored(table.patches)).is_new():
            return df
        return apply_patches(df, patches.read(), table.key)

    def stored(self, table: Table) -> StoredTable:
        """Return the writable table, seeded from the export if it is an exported table."""
        seed = (
            partial(self.exported, table)
            if table.name in schemas.EXPORT_TABLES
            else None
        )
        return StoredTable(self.spark, table, f"{self.store_dir}/{table.name}", seed)

    def lock(self, name: str, wait_seconds: float = 0) -> AbstractContextManager[None]:
        """Return the named store lock; entering raises `LockBusyError` if another job holds it."""
        return exclusive(
            Folder(self.spark, f"{self.store_dir}/_locks/{name}"), wait_seconds
        )

    def on_change(self, listener: Callable[["Warehouse"], None]) -> None:
        """Register `listener` for changes that this session's jobs make to this store only."""
        _followers.setdefault(self.spark, {})[listener] = self._store_dir

    def announce_change(self) -> None:
        """Notify listeners that this store's view of the exported tables has changed."""
        for listener, store_dir in list(_followers.get(self.spark, {}).items()):
            if store_dir == self.store_dir:
                listener(self)

    def exported(self, table: Table) -> DataFrame:
        """Read the table as exported, converting empty strings to null."""
        df = self.spark.read.schema(table.ddl).parquet(self._export_path(table.name))
        return blanks_as_null(df, table.schema, table.verbatim)

    def arriving(self, table: Table) -> DataFrame:
        """Read the exported table as a stream that processes each new file once."""
        # The braces make the path a glob, which the file source accepts even for a single file.
        path = self._export_path("{" + table.name + "}")
        df = create_stream_reader(self.spark).schema(table.ddl).parquet(path)
        return blanks_as_null(df, table.schema, table.verbatim)

    def check_schema(self, table: Table) -> None:
        """Raise `SchemaMismatchError` unless the export has exactly the declared columns."""
        reader = self.spark.read.option("mergeSchema", True)
        actual = _get_field_signatures(
            reader.parquet(self._export_path(table.name)).schema
        )
        expected = _get_field_signatures(table.schema)
        if actual != expected:
            raise SchemaMismatchError(
                f"{table.name} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
            )

    def _export_path(self, name: str) -> str:
        return f"{self.export_dir}/{name}.parquet"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that limits the number of files per micro-batch."""
    max_files = spark.conf.get(FILES_PER_BATCH, str(DEFAULT_FILES_PER_BATCH))
    return spark.readStream.option("maxFilesPerTrigger", max_files)


def blanks_as_null(
    df: DataFrame, schema: StructType, exclude_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Recursively convert empty strings to null, as the source system treats them the same."""
    return df.selectExpr(
        *(
            (
                field.name
                if field.name in exclude_cols
                else f"{_build_blank_to_null_expr(field.name, field.dataType)} AS {field.name}"
            )
            for field in schema
        )
    )


def _build_blank_to_null_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"IF({expr} = '', NULL, {expr})"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, entry -> {_build_blank_to_null_expr('entry', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', {_build_blank_to_null_expr(f'{expr}.{f.name}', f.dataType)}"
            for f in data_type
        )
        return f"IF({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return expr


def _get_field_signatures(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}
