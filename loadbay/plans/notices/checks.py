"""Jobs that reconcile the shipment history against advance ship notices."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.codes import CARTON_NOTICE, ORDER_NOTICE
from loadbay.operators import history, notices
from loadbay.operators.hot_keys import materialize_for_sampling
from loadbay.operators.shipments import SHIPMENT
from loadbay.plans.notices.readings import (
    read_notice_log,
    quarantine_unreadable,
    parse_notices_cached,
)
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import record_errors, build_error_entries
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse


def get_dated_notices(
    warehouse: Warehouse, dates_df: DataFrame, type_filter: str = "true"
) -> DataFrame:
    """Return parsed notices with invoice dates, covering at least the shipments in `dates_df`."""
    candidates_df = notices.filter_candidate_messages(
        read_notice_log(warehouse).where(type_filter), dates_df
    )
    return notices.with_invoice_date(
        parse_notices_cached(warehouse, candidates_df), dates_df
    )


def compute_notice_sums(
    warehouse: Warehouse,
    job_name: str,
    pending_df: DataFrame,
    type_filter: str = "true",
) -> DataFrame:
    """Sum the notices since invoice_date for each shipment in `pending_df`.

    Issues that make a check unreliable are recorded as job errors: missing invoice dates, and
    invalid notices that belong to one of these shipments or have an unresolved reference.
    """
    dates_df = materialize(pending_df.select(SHIPMENT, "invoice_date"))
    totals_df = get_dated_notices(warehouse, dates_df, type_filter)
    invalid_df = totals_df.where(
        f"status != 'ok' AND ({SHIPMENT} IS NOT NULL OR {notices.UNRESOLVED_REFERENCE})"
    )
    error_dfs = (
        build_error_entries(invalid_df, "notice", "message_id", "status"),
        build_error_entries(
            dates_df.where("invoice_date IS NULL"),
            "shipment",
            SHIPMENT,
            "'no_invoice_date'",
        ),
    )
    run_concurrently(
        warehouse.spark,
        lambda: record_errors(warehouse, job_name, *error_dfs),
        lambda: quarantine_unreadable(warehouse, totals_df),
    )
    return notices.sum_notices(totals_df)


def asn_lpn_check(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare invoiced shipments' carton and unit counts with their carton-level notices.

    Returns each shipment's proposed status: 83 if both match, else 82. The history is not changed.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    return _run_check(
        warehouse, "asn_lpn_check", history.CARTON_CHECK, CARTON_NOTICE
    ).selectExpr(
        SHIPMENT,
        "lpn_notices AS notices",
        "asn_cartons",
        "lpn_qty AS asn_qty",
        "shipment_status",
        "invoice_verified",
    )


def asn_po_check(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare unit counts with order-level notices for shipments past the carton check.

    Returns each shipment's proposed status: 85 if they match, else 84. The history is not changed.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    return _run_check(
        warehouse, "asn_po_check", history.ORDER_CHECK, ORDER_NOTICE
    ).selectExpr(
        SHIPMENT,
        "po_notices AS notices",
        "po_qty AS asn_qty",
        "shipment_status",
        "invoice_verified",
    )


def asn_carton_discrepancies(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find cartons missing from the notices or the shipment, or with mismatched quantities."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    invoiced_df = warehouse.history.where("invoice_date IS NOT NULL")
    parsed_df = notices.parse_notices(
        warehouse.notices.where(f"msg_type = '{CARTON_NOTICE}'")
    )
    valid_df = materialize_for_sampling(
        parsed_df.where("status = 'ok'").drop("raw_text").distinct()
    )
    return notices.find_carton_discrepancies(
        invoiced_df, warehouse.cartons, warehouse.lines, valid_df
    )


def asn_resend_audit(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find notices resent under a new id, and pair each with the notice it duplicates.

    The checks double-count these, so they explain mismatches that a dock recount cannot.
    """
    return notices.find_duplicate_notices(
        Warehouse(spark, export_dir, store_dir).notices
    )


def _run_check(
    warehouse: Warehouse, job_name: str, step: history.Step, notice_type: str
) -> DataFrame:
    pending_df = warehouse.history.where(step.selects)
    sums_df = compute_notice_sums(
        warehouse, job_name, pending_df, f"msg_type = '{notice_type}'"
    )
    return step.alone(notices.with_notice_sums(pending_df, sums_df))
