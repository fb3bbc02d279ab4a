"""Run streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadbay.operators.grouping import aggregate_by_key
from loadbay.sources.scratch import materialize, scratch_scope
from loadbay.sources.stored import StoredTable
from loadbay.sources.warehouse import Warehouse


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    every: str | None,
) -> None:
    """Call `batch_handler` with each micro-batch and a label that is stable across replays.

    Writes that use the label, and inserts by key, are therefore idempotent on replay.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df, f"{stream_name}_{batch_id}")

    query = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", _get_checkpoint_path(warehouse, stream_name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def list_batch_files(warehouse: Warehouse, batch_label: str) -> DataFrame:
    """Return the `uri` of each file in a single-source stream's batch, including empty files."""
    stream_name, _, batch_id = batch_label.rpartition("_")
    log_path = f"{_get_checkpoint_path(warehouse, stream_name)}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries_df = warehouse.spark.read.schema("path string, batchId long").json(log_path)
    return entries_df.where(f"batchId = {batch_id}").selectExpr("path AS uri")


def deduplicate_across_batches(
    seen_table: StoredTable, batch_df: DataFrame, batch_label: str
) -> DataFrame:
    """Record and return the batch's distinct rows that were not seen in an earlier batch."""
    new_df = seen_table.add_new(
        batch_df if seen_table.is_new() else materialize(batch_df), batch_label
    )
    seen_table.tidy()
    return new_df


def merge_aggregates(
    table: StoredTable,
    aggregates_df: DataFrame,
    agg_exprs: Sequence[str],
    batch_label: str,
) -> None:
    """Combine a batch's partial aggregates with the stored ones by key and upsert the result."""
    if not table.is_new():
        aggregates_df = materialize(aggregates_df)
        aggregates_df = aggregate_by_key(
            table.matching(aggregates_df).unionByName(aggregates_df),
            table.key,
            *agg_exprs,
        )
    table.merge(aggregates_df, batch_label)


def _get_checkpoint_path(warehouse: Warehouse, stream_name: str) -> str:
    return f"{warehouse.store_dir}/_checkpoints/{stream_name}"
