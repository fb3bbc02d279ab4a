"""Standalone jobs for the individual steps of the maintenance pass.

Each job upserts its changed rows into the stored history, returns them, and can be limited to
specific `shipments`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import DEFAULT_AS_OF, timestamp_literal
from loadbay.operators import history
from loadbay.operators.joins import filter_by_keys
from loadbay.operators.notices import with_notice_sums
from loadbay.operators.shipments import SHIPMENT
from loadbay.plans.history.maintenance import (
    HISTORY_LOCK,
    get_history_sources,
    queue_events,
)
from loadbay.plans.notices.checks import compute_notice_sums
from loadbay.plans.together import run_concurrently
from loadbay.sources.schemas import SHIPMENT_HISTORY
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse


def history_full_row(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the history with a new row for every shipment, as in an initial load."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    with warehouse.lock(HISTORY_LOCK):
        worksheet = history.build_worksheet(
            get_history_sources(warehouse, from_scratch=True), as_of
        )
        return warehouse.stored(SHIPMENT_HISTORY).replace(
            history.INSERT_NEW.alone(worksheet)
        )


def history_insert_new(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    shipments: Sequence[str] | None = None,
) -> DataFrame:
    """Insert a history row for each shipment that has none, regardless of status."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    with _locked_worksheet(
        warehouse, history.INSERT_NEW, as_of, shipments
    ) as worksheet:
        return warehouse.stored(SHIPMENT_HISTORY).merge(
            history.INSERT_NEW.alone(worksheet)
        )


def history_status_rebuild(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    shipments: Sequence[str] | None = None,
    reasons: Sequence[str] = tuple(history.REBUILD_REASONS),
) -> DataFrame:
    """Rebuild history rows that are stale or whose shipments were cancelled or closed.

    `reasons` selects from cancelled, refresh_open, closed and refresh_closed; each returned row
    includes its reason. Newly closed shipments get an export event.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    step = history.make_rebuild_step(reasons)
    with _locked_worksheet(warehouse, step, as_of, shipments) as worksheet:
        with_reason_df = worksheet.selectExpr(
            "*", f"{history.REBUILD_REASON} AS reason"
        )
        rebuilt_df = materialize(
            history.select_history_columns(
                step.alone(with_reason_df), "reason", "as_of"
            )
        )
        queue_events(
            warehouse, history.export_events(rebuilt_df, closed="reason = 'closed'")
        )
        warehouse.stored(SHIPMENT_HISTORY).merge(rebuilt_df)
    return rebuilt_df.drop("as_of")


def history_mark_invoiced(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    shipments: Sequence[str] | None = None,
    invoice_date: datetime | None = None,
) -> DataFrame:
    """Mark closed shipments that have invoice records as invoiced, and run verification once.

    The invoice date comes from the first shipped carton unless overridden by `invoice_date`, which
    requires `shipments`. Each invoiced shipment gets an export event.
    """
    if invoice_date is not None and shipments is None:
        raise ValueError(
            "an explicit invoice_date needs the shipments that it is meant for"
        )
    warehouse = Warehouse(spark, export_dir, store_dir)
    step = history.make_invoice_step()
    with _locked_worksheet(warehouse, step, as_of, shipments) as worksheet:
        if invoice_date is not None:
            worksheet = worksheet.withColumn(
                "first_shipped", F.expr(timestamp_literal(invoice_date))
            )
        shipments_to_invoice = materialize(worksheet.where(step.selects))
        invoice_dates = shipments_to_invoice.selectExpr(
            SHIPMENT, "first_shipped AS invoice_date"
        )
        notice_sums, _ = run_concurrently(
            spark,
            lambda: compute_notice_sums(
                warehouse, "history_mark_invoiced", invoice_dates
            ),
            lambda: queue_events(
                warehouse, history.export_events(shipments_to_invoice, invoiced="true")
            ),
        )
        return warehouse.stored(SHIPMENT_HISTORY).merge(
            step.alone(with_notice_sums(shipments_to_invoice, notice_sums))
        )


def history_verify_invoiced(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    shipments: Sequence[str] | None = None,
) -> DataFrame:
    """Reconcile invoiced but unverified shipments with their notices, setting status 84 or 85.

    Returns each shipment's old status, the results of both checks and its new status.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    step = history.make_verify_step()
    with warehouse.lock(HISTORY_LOCK):
        history_df = filter_by_keys(warehouse.history, SHIPMENT, shipments)
        shipments_to_verify = history.join_history_with_shipments(
            history_df, warehouse.shipments
        ).where(step.selects)
        notice_sums = compute_notice_sums(
            warehouse, "history_verify_invoiced", shipments_to_verify
        )
        worksheet = with_notice_sums(shipments_to_verify, notice_sums).selectExpr(
            "*",
            "shipment_status AS old_status",
            f"IF({history.AWAITS_CARTON_CHECK}, {history.CARTONS_MATCH}, NULL) AS carton_check",
            f"{history.ORDER_QTY} AS order_qty",
        )
        audit_columns = ("old_status", "carton_check", "order_qty")
        result_df = materialize(
            history.select_history_columns(step.alone(worksheet), *audit_columns)
        )
        warehouse.stored(SHIPMENT_HISTORY).merge(result_df)
    return result_df.select(
        SHIPMENT, *audit_columns, "shipment_status", "invoice_verified"
    )


def history_final_refresh(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    shipments: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh header, totals and close dates of recently verified shipments, only in hour 01."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    with _locked_worksheet(
        warehouse, history.FINAL_REFRESH, as_of, shipments
    ) as worksheet:
        return warehouse.stored(SHIPMENT_HISTORY).merge(
            history.FINAL_REFRESH.alone(worksheet)
        )


@contextmanager
def _locked_worksheet(
    warehouse: Warehouse,
    step: history.Step,
    as_of: datetime,
    shipments: Sequence[str] | None,
) -> Iterator[DataFrame]:
    with warehouse.lock(HISTORY_LOCK):
        sources = get_history_sources(warehouse, shipments).due_for(step, as_of)
        yield history.build_worksheet(sources, as_of)
