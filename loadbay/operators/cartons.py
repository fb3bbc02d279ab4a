"""Carton filters, deduplication of reused carton numbers, and carton content aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.functions.text import is_in
from loadbay.operators.grouping import first_by, aggregate_by_key
from loadbay.operators.joins import join_dimension

# Outbound cartons, excluding pallets.
OUTBOUND = "(lpn_type = 1 AND inbound_outbound_indicator = 'O')"

# Outbound cartons that have shipped.
SHIPPED = f"({OUTBOUND} AND lpn_facility_status = {codes.SHIPPED})"

# Outbound cartons or pallets that are loaded on a trailer or have shipped.
ON_BOARD = (
    "(inbound_outbound_indicator = 'O' "
    f"AND lpn_facility_status IN ({codes.LOADED}, {codes.SHIPPED}))"
)

INTERNATIONAL = f"(({is_in('ship_via', codes.INTERNATIONAL_VIAS)}) IS TRUE)"


def get_first_carton_per_number(cartons: DataFrame, *columns: str) -> DataFrame:
    """Return lpn_id and `columns` of the outbound carton with the lowest id per carton number."""
    return first_by(
        cartons.where(OUTBOUND), ["tc_lpn_id"], "lpn_id", ["lpn_id", *columns]
    )


def get_first_carton_per_number_or_null(
    cartons: DataFrame, *columns: str, aggregates: Sequence[str] = ()
) -> DataFrame:
    """Like `get_first_carton_per_number`, but numbers with no outbound carton get a row of nulls.

    `aggregates` are computed over all rows of each carton number, in the same shuffle.
    """
    order_by = f"IF({OUTBOUND}, lpn_id, NULL)"
    return first_by(cartons, ["tc_lpn_id"], order_by, ["lpn_id", *columns], *aggregates)


def aggregate_carton_contents(lines: DataFrame, bom: DataFrame) -> DataFrame:
    """Total the packed units, components, ounces and BOM-matched lines of each non-empty carton.

    The BOM is pre-aggregated per item so the join never fans out `lines`, the largest table,
    which is then reduced to one row per carton before the shuffle.
    """
    item_totals = aggregate_by_key(
        bom.withColumnRenamed("item_id_hdr", "item_id"),
        ["item_id"],
        "count(*) AS component_rows",
        "sum(quantity_dtl) AS item_components",
        "CAST(sum(quantity_dtl * unit_weight_dtl) AS DECIMAL(27, 4)) AS item_ounces",
    )
    return aggregate_by_key(
        join_dimension(lines, item_totals, "item_id", row_id=["lpn_id"]),
        ["lpn_id"],
        "count(component_rows) AS known_lines",
        "sum(size_value) AS units",
        "sum(size_value * item_components) AS components",
        "sum(size_value * item_ounces) AS ounces",
        "count_if(size_value IS NULL OR item_ounces IS NULL) AS unweighed_lines",
    )


def compute_packing_totals(lines: DataFrame) -> DataFrame:
    """Compute packed units and the value of order lines at order prices, per non-empty carton."""
    has_order = "distribution_order_dtl_id IS NOT NULL"
    return aggregate_by_key(
        lines,
        ["lpn_id"],
        "sum(size_value) AS units",
        f"count_if({has_order}) AS order_lines",
        f"count_if({has_order} AND price IS NULL) AS unpriced_lines",
        f"CAST(sum(coalesce(price, 0) * size_value) FILTER (WHERE {has_order}) AS DECIMAL(38, 2)) "
        "AS declared_value",
    )


def with_line_totals(cartons: DataFrame, lines: DataFrame) -> DataFrame:
    """Add line_count, item_count (distinct items) and packed units to each carton."""
    counts = ("count(*) AS line_count", "count(DISTINCT item_id) AS item_count")
    totals = aggregate_by_key(lines, ["lpn_id"], *counts, "sum(size_value) AS units")
    return cartons.join(totals, "lpn_id", "left").fillna(
        0, ["line_count", "item_count"]
    )


def compute_declared_values(cartons: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each outbound carton's declared value, which is null if it has no order lines."""
    return (
        cartons.where(OUTBOUND)
        .join(compute_packing_totals(lines), "lpn_id", "left")
        .selectExpr(
            "lpn_id",
            "tc_lpn_id",
            "coalesce(order_lines, 0) AS order_lines",
            "coalesce(unpriced_lines, 0) AS unpriced_lines",
            "declared_value",
        )
    )
