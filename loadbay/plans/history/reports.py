"""Shipment reports and data quality audits of the shipment history."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import DEFAULT_AS_OF
from loadbay.operators import history, notices, shipments, volumes
from loadbay.operators.joins import filter_by_keys, filter_by_keys_with_placeholders
from loadbay.operators.shipments import HEADER, SHIPMENT
from loadbay.plans.cartons.by_key import join_stored_cartons_with_lines
from loadbay.plans.notices.checks import get_dated_notices
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse


def shipment_stats(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    by_key: bool = False,
) -> DataFrame:
    """Count the cartons, ounces, components and packed units on board each shipment.

    `by_key` avoids a shuffle by joining the cartons and lines last loaded by `carton_lookup_store`.
    """
    shipment_totals = _with_totals(Warehouse(spark, export_dir, store_dir), by_key)
    return shipment_totals.select(SHIPMENT, *history.TOTALS)


def shipment_partner_route(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up each shipment's route and business partner."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    shipment_routes = shipments.with_partner_route(warehouse.shipments, warehouse.setup)
    return shipment_routes.select(SHIPMENT, "business_partner_id", "route_alias_id")


def trailer_close_dates(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each shipment's first and last trailer close times from the scanner log."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    return shipments.compute_close_dates(warehouse.scans, warehouse.shipments)


def shipment_invoice_date(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Derive each history row's invoice date from the shipment's first shipped carton."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    return shipments.compute_invoice_dates(warehouse.history, warehouse.cartons)


def invoiced_carton_count(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    numbers: Sequence[str] | None = None,
) -> DataFrame:
    """Count each shipment's shipped cartons; -8 is unknown, -6 only loaded, -5 only assigned.

    `numbers` limits the result to the given shipments, including any that are unknown.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    cartons = filter_by_keys_with_placeholders(warehouse.cartons, SHIPMENT, numbers)
    return shipments.carton_counts(
        filter_by_keys(warehouse.shipments, SHIPMENT, numbers), cartons
    )


def history_header_refresh(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    min_changes: int = len(HEADER),
) -> DataFrame:
    """Preview each history row's refreshed header and its number of changed fields.

    A header is refreshed only if at least `min_changes` fields changed (by default, all of them).
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    worksheet = history.join_history_with_shipments(
        warehouse.history, warehouse.shipments
    ).where("shipment_id IS NOT NULL")
    return worksheet.selectExpr(
        SHIPMENT,
        f"{history.CHANGED_FIELD_COUNT} AS changed_fields",
        f"changed_fields >= {min_changes} AS refreshed",
        *(
            f"{expr} AS {name}"
            for name, expr in history.build_header_assignments(min_changes).items()
        ),
    )


def history_stat_refresh(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview each history row's refreshed totals and close dates, keeping any first close date."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    worksheet = history.with_live_close_dates(
        warehouse.history, warehouse.scans, warehouse.shipments
    )
    worksheet = history.with_live_totals(
        worksheet, warehouse.cartons, warehouse.lines, warehouse.bom
    )
    return worksheet.selectExpr(
        SHIPMENT,
        *(
            f"{expr} AS {name}"
            for name, expr in history.STATS_REFRESH_ASSIGNMENTS.items()
        ),
    )


def history_verify_strict(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview strict verification of unverified shipments: a carton mismatch stays at status 82.

    `masked` flags the mismatches that default verification advances to 85 on its second attempt.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    step = history.make_verify_step(strict=True)
    shipments_to_verify = history.join_history_with_shipments(
        warehouse.history, warehouse.shipments
    ).where(step.selects)
    dated_notices = get_dated_notices(
        warehouse, materialize(shipments_to_verify.select(SHIPMENT, "invoice_date"))
    )
    worksheet = notices.with_notice_sums(
        shipments_to_verify, notices.sum_notices(dated_notices)
    )
    masked_expr = f"{history.FAILS_CARTON_CHECK} AND {history.ORDERS_MATCH} AS masked"
    result_df = step.alone(worksheet.selectExpr("*", masked_expr))
    return result_df.select(SHIPMENT, "shipment_status", "invoice_verified", "masked")


def history_drift_audit(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List the history rows that are missing, orphaned, stuck, overdue or have wrong totals."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    worksheet = history.with_as_of(
        history.join_history_with_shipments(warehouse.history, warehouse.shipments),
        as_of,
    )
    return history.detect_drift(
        history.with_live_totals(
            worksheet, warehouse.cartons, warehouse.lines, warehouse.bom
        )
    )


def carrier_volume_rollup(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate closed shipments by carrier, ship via and day, with subtotals and a grand total."""
    return volumes.compute_volume_rollup(
        _with_totals(Warehouse(spark, export_dir, store_dir))
    )


def shipment_cycle_times(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute trailer loading time and close-to-departure time per carrier."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    return volumes.compute_cycle_times(
        warehouse.shipments, warehouse.scans, warehouse.cartons
    )


def _with_totals(warehouse: Warehouse, by_key: bool = False) -> DataFrame:
    join_contents = partial(shipments.contents_on_board, bom=warehouse.bom)
    if by_key:
        contents = join_stored_cartons_with_lines(warehouse, join_contents)
    else:
        contents = join_contents(warehouse.cartons, warehouse.lines)
    return shipments.with_totals(warehouse.shipments, contents)
