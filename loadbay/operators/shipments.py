"""Derive shipment header, route, load, close and invoice attributes from the source tables."""

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.operators.cartons import (
    ON_BOARD,
    OUTBOUND,
    SHIPPED,
    aggregate_carton_contents,
)
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import join_dimension, skew_join
from loadbay.operators.setup import get_code_rows, get_route_aliases

SHIPMENT = "tc_shipment_id"

CARRIER = "coalesce(dsg_carrier_code, assigned_carrier_code)"

# Maps each history header column to its source expression in the shipments table.
HEADER = {
    "bol": "bill_of_lading_number",
    "trailer_number": "trailer_number",
    "carrier": CARRIER,
    "ship_via": "assigned_ship_via",
    "destination": "d_facility_id",
}

# Predicates for this warehouse's dock door scans and their load and close subtypes.
TRAILER_SCAN = f"(tran_type = '800' AND whse = '{codes.WAREHOUSE}')"
LOAD_SCAN = "(tran_code = '001' AND menu_optn_name = 'RF Load Trailer')"
CLOSE_SCAN = "(tran_code = '003' AND menu_optn_name = 'RF Close Trailer')"


def contents_on_board(
    cartons: DataFrame, lines: DataFrame, bom: DataFrame
) -> DataFrame:
    """Return the on-board cartons that have lines, joined to `aggregate_carton_contents`."""
    return cartons.where(ON_BOARD).join(aggregate_carton_contents(lines, bom), "lpn_id")


def totals_on_board(carton_contents: DataFrame) -> DataFrame:
    """Total the cartons, ounces, components and packed units in `contents_on_board` by shipment."""
    return aggregate_by_key(
        carton_contents,
        [SHIPMENT],
        "count_if(known_lines > 0) AS cartons",
        "sum(ounces) AS weight",
        "sum(components) AS quantity",
        "sum(units) AS nominal_qty",
    )


def with_totals(shipments: DataFrame, carton_contents: DataFrame) -> DataFrame:
    """Add `totals_on_board` to shipments. Empty shipments get 0 cartons; other totals are null."""
    return shipments.join(totals_on_board(carton_contents), SHIPMENT, "left").fillna(
        {"cartons": 0}
    )


def with_partner_route(shipments: DataFrame, setup: DataFrame) -> DataFrame:
    """Add route_alias_id and business_partner_id; a lane partner overrides the route partner.

    Both are null unless the shipment's route is known and has a partner row.
    """
    route_partners = get_code_rows(setup, "ROUTE_PARTNER").selectExpr(
        "code_id AS route_alias_id", "code_value AS route_partner"
    )
    lane_partners = get_code_rows(setup, "PARTNER").selectExpr(
        "code_id AS lane_name", "true AS lane_is_partner"
    )
    routed = join_dimension(
        shipments,
        get_route_aliases(setup).join(route_partners, "route_alias_id"),
        "static_route_id",
    )
    return join_dimension(routed, lane_partners, "lane_name").selectExpr(
        *shipments.columns,
        "IF(route_alias_id IS NOT NULL AND lane_is_partner, lane_name, route_partner) "
        "AS business_partner_id",
        "route_alias_id",
    )


def get_trailer_scans(
    scans: DataFrame, shipments: DataFrame, predicate: str
) -> DataFrame:
    """Return distinct dock scans that match `predicate` and postdate their shipment's creation."""
    trailer_scans = scans.where(f"{TRAILER_SCAN} AND ({predicate})").selectExpr(
        "scan_id",
        f"ref_field_1 AS {SHIPMENT}",
        f"{CLOSE_SCAN} AS is_close",
        "mod_date_time",
    )
    creation_times = shipments.select(SHIPMENT, "created_dttm")
    matched = skew_join(
        trailer_scans.distinct(),
        creation_times,
        [SHIPMENT],
        ["scan_id"],
        "inner",
        keyed_like=trailer_scans,
    )
    return matched.where("mod_date_time > created_dttm")


def compute_close_dates(scans: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the first and last close time and the close scan count for each closed trailer."""
    return aggregate_by_key(
        get_trailer_scans(scans, shipments, CLOSE_SCAN),
        [SHIPMENT],
        "min(mod_date_time) AS close_date_first",
        "max(mod_date_time) AS close_date_last",
        "count(*) AS close_scans",
    )


def aggregate_departures(cartons: DataFrame) -> DataFrame:
    """Aggregate shipped outbound cartons into a count and earliest ship time per shipment."""
    return aggregate_by_key(
        cartons.where(SHIPPED),
        [SHIPMENT],
        "count(*) AS shipped_cartons",
        "min(shipped_dttm) AS first_shipped",
    )


def compute_invoice_dates(history: DataFrame, cartons: DataFrame) -> DataFrame:
    """Derive each history row's invoice date from its earliest carton ship time.

    Falls back to the stored date if no cartons have shipped.
    """
    return history.join(aggregate_departures(cartons), SHIPMENT, "left").selectExpr(
        SHIPMENT,
        "coalesce(shipped_cartons, 0) AS shipped_cartons",
        "IF(shipped_cartons IS NULL, invoice_date, first_shipped) AS invoice_date",
    )


def invoice_records(cartons: DataFrame) -> DataFrame:
    """Return the shipment ID from each carton's invoice record."""
    invoiced_cartons = cartons.where("outpt_shipment_id IS NOT NULL")
    return invoiced_cartons.selectExpr(f"outpt_shipment_id AS {SHIPMENT}")


def carton_counts(
    shipments: DataFrame, cartons: DataFrame, known_only: bool = False
) -> DataFrame:
    """Return count_code per shipment: the shipped carton count, or a reason code if none shipped.

    Shipments that appear only in `cartons` are included unless `known_only` is set.
    """
    status_counts = aggregate_by_key(
        cartons.where(f"{SHIPMENT} IS NOT NULL"),
        [SHIPMENT],
        f"count_if({SHIPPED}) AS shipped",
        f"count_if({OUTBOUND} AND lpn_facility_status = {codes.LOADED}) AS loaded",
        f"count_if({OUTBOUND}) AS assigned",
    )
    return shipments.join(
        status_counts, SHIPMENT, "left" if known_only else "full"
    ).selectExpr(
        SHIPMENT,
        f"""CASE WHEN shipment_id IS NULL THEN {codes.SHIPMENT_NOT_FOUND}
                 WHEN shipped > 0 THEN shipped
                 WHEN loaded > 0 THEN {codes.ONLY_LOADED}
                 WHEN assigned > 0 THEN {codes.ONLY_ASSIGNED}
            END AS count_code""",
    )
