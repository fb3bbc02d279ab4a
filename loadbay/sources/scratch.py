"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loadbay.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access and that is deleted on application exit."""
    folder = _get_scratch_folder(spark)
    return folder / folder.new_name(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to a scratch table, truncating lineage and providing size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that streaming jobs do not accumulate them."""
    folder = _get_scratch_folder(spark)
    name = folder.new_name("scope")
    token = _scope.set(folder / name)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard(name)


def _get_scratch_folder(spark: SparkSession) -> Folder:
    shared_dir = _get_shared_folder(spark)
    if shared_dir not in _application_folders:
        _application_folders[shared_dir] = Folder(spark, shared_dir).make_temporary(
            "loadbay"
        )
    return Folder(spark, _scope.get() or _application_folders[shared_dir])


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    # Local mode runs in a single process, so all tasks share the local temp directory.
    return tempfile.gettempdir()
