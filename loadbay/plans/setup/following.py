"""Incremental processing of successive exports into the same store."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import DEFAULT_AS_OF
from loadbay.operators.progress import compute_shipment_progress
from loadbay.plans.carrier.applying import (
    DOCUMENTS_LOCK,
    GENERATED_DOC_ID_BASE,
    apply_to_new_export,
)
from loadbay.plans.notices.readings import (
    read_notice_log,
    quarantine_unreadable,
    parse_notices_cached,
)
from loadbay.plans.together import run_concurrently
from loadbay.sources.schemas import (
    EXPORT_TABLES,
    LABEL_DOCS,
    SETUP_CODES,
    SHIPMENT_HISTORY,
    Table,
)
from loadbay.sources.warehouse import Warehouse

# Once ingested, these tables are maintained by jobs and are not refreshed from later exports.
MAINTAINED_TABLES = (SHIPMENT_HISTORY, SETUP_CODES)


def follow_export(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync the latest export into a persistent store, and return each shipment's progress.

    Carrier responses are applied once, and persist after they drop out of the exports. They update
    only a carton's tracking number and a label's URL and ship via; all other columns come from
    the export. Each notice is validated using its latest log row, and parsed only if its body is
    new or changed. Unreadable responses and notices are quarantined. The job is idempotent.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    _refresh_ingested_tables(warehouse)
    parsed_notices_df, _ = run_concurrently(
        spark,
        partial(_validate_notices, warehouse),
        partial(apply_to_new_export, warehouse, as_of),
    )
    return compute_shipment_progress(
        warehouse.cartons, warehouse.docs, parsed_notices_df
    )


def _validate_notices(warehouse: Warehouse) -> DataFrame:
    parsed_notices_df = parse_notices_cached(warehouse, read_notice_log(warehouse))
    quarantine_unreadable(warehouse, parsed_notices_df, also="status = 'malformed'")
    return parsed_notices_df


def _refresh_ingested_tables(warehouse: Warehouse) -> None:
    """Overwrite tables ingested from an earlier export, which would shadow the current one."""

    def refresh_table(table: Table) -> None:
        stored_table = warehouse.stored(table)
        df = warehouse.exported(table)
        if table == LABEL_DOCS:
            df = df.union(
                stored_table.read().where(f"doc_id > {GENERATED_DOC_ID_BASE}")
            )
        stored_table.replace(df)

    synced_tables = (
        table for table in EXPORT_TABLES.values() if table not in MAINTAINED_TABLES
    )
    ingested_tables = [
        t
        for t in synced_tables
        if any(c.kind == "full" for c in warehouse.stored(t).commits())
    ]
    with warehouse.lock(DOCUMENTS_LOCK):
        run_concurrently(
            warehouse.spark,
            *(partial(refresh_table, table) for table in ingested_tables),
        )
