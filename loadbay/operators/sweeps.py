"""Find shipments and cartons that need follow-up, and build the corresponding commands."""

from datetime import datetime

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.functions.text import is_in
from loadbay.functions.times import format_file_timestamp, timestamp_literal
from loadbay.operators.cartons import OUTBOUND
from loadbay.operators.joins import join_dimension


def find_unreported_trailers(
    history: DataFrame,
    docs: DataFrame,
    setup: DataFrame,
    invoiced_since: datetime | None = None,
) -> DataFrame:
    """Return the history rows of invoiced parcel shipments with no stored trailer report."""
    rerouted_vias = (
        setup.where(
            f"code_type = 'ALT_VIA' AND carrier_code = '{codes.PARCEL_CARRIER}' "
            f"AND code_value != code_id AND {is_in('code_value', codes.INVOICED_ALTERNATES)}"
        )
        .selectExpr("code_id AS ship_via", "true AS rerouted")
        .distinct()
    )
    invoiced = history.where(
        f"shipment_status >= {codes.INVOICED} AND invoice_date IS NOT NULL"
    )
    if invoiced_since is not None:
        invoiced = invoiced.where(
            f"invoice_date >= {timestamp_literal(invoiced_since)}"
        )
    parcel_shipments = join_dimension(invoiced, rerouted_vias, "ship_via").where(
        f"rerouted OR (carrier = '{codes.HOUSE_CARRIER}' "
        f"AND {is_in('ship_via', codes.INVOICED_VIAS)})"
    )
    reported_ids = docs.where(f"doc_type = '{codes.REPORT_DOC}'").selectExpr(
        "object_id AS tc_shipment_id"
    )
    return parcel_shipments.drop("rerouted").join(
        reported_ids.distinct(), "tc_shipment_id", "left_anti"
    )


def find_parcels_on_freight(cartons: DataFrame, updated_after: datetime) -> DataFrame:
    """Return cartons that shipped under a freight ship via but have a parcel tracking number."""
    return cartons.where(
        f"""{OUTBOUND} AND tc_company_id = 1 AND lpn_facility_status >= {codes.SHIPPED}
            AND tracking_nbr IS NOT NULL AND last_updated_dttm > {timestamp_literal(updated_after)}
            AND NOT {is_in("ship_via", codes.PARCEL_VIAS)}"""
    )


def build_invoice_commands(history: DataFrame, timestamp_sql: str) -> DataFrame:
    """Filter history to rows with a status of closed or later, and add their invoice commands."""
    eligible = history.where(f"shipment_status >= {codes.CLOSED}")
    return _with_command(
        eligible, codes.LOAD_AND_INVOICE, "tc_shipment_id", timestamp_sql
    )


def build_cancel_commands(cartons: DataFrame, timestamp_sql: str) -> DataFrame:
    """Filter to cartons with a tracking number, and add their cancel commands."""
    return _with_command(
        cartons.where("tracking_nbr IS NOT NULL"),
        codes.CANCEL,
        "tc_lpn_id",
        timestamp_sql,
    )


def _with_command(
    df: DataFrame, command_type: str, id_column: str, timestamp_sql: str
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{id_column} || '_' || {format_file_timestamp(timestamp_sql)} AS file_name",
        f"'{command_type}|' || {id_column} || '|0|' AS command",
    )
