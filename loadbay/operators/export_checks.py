"""Data quality checks for export rows that would cause missing or duplicate data downstream."""

from functools import reduce

from pyspark.sql import DataFrame

from loadbay.functions.text import quoted
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import join_dimension, skew_join
from loadbay.operators.shipments import SHIPMENT

# One mapping per table, from check name to its SQL failure condition.
CARTON_CHECKS = {
    "carton_shipment": f"{SHIPMENT} IS NOT NULL AND shipment_found IS NULL",
    "carton_store": "store_found IS NULL",
    "carton_number": "lpn_id > first_lpn_id",
}
LINE_CHECKS = {
    "line_carton": "carton_missing",
    "line_item": "item_found IS NULL",
    "line_size": "size_value IS NULL OR size_value < 1",
}
HISTORY_CHECKS = {"history_shipment": "shipment_found IS NULL"}


def find_carton_failures(
    cartons: DataFrame, shipments: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Find cartons with an unknown shipment or store, or that reuse an earlier carton's number."""
    stores = facilities.selectExpr(
        "facility_alias_id AS d_facility_alias_id", "true AS store_found"
    )
    duplicate_numbers = aggregate_by_key(
        cartons, ["tc_lpn_id"], "min(lpn_id) AS first_lpn_id", "count(*) AS bearers"
    ).where("bearers > 1")
    df = join_dimension(cartons, stores, "d_facility_alias_id")
    df = skew_join(
        df, _shipment_keys(shipments), [SHIPMENT], ["lpn_id"], keyed_like=cartons
    )
    df = skew_join(df, duplicate_numbers, ["tc_lpn_id"], ["lpn_id"], keyed_like=cartons)
    return _run_checks(df, "lpn_id", CARTON_CHECKS)


def find_line_failures(
    lines: DataFrame, cartons: DataFrame, bom: DataFrame
) -> DataFrame:
    """Find lines with an unknown carton or item, or without a positive size_value."""
    items = bom.selectExpr("item_id_hdr AS item_id", "true AS item_found").distinct()
    orphan_ids = (
        lines.groupBy("lpn_id")
        .count()
        .join(cartons, "lpn_id", "left")
        .where("tc_lpn_id IS NULL")
        .selectExpr("lpn_id", "true AS carton_missing")
    )
    df = join_dimension(
        skew_join(lines, orphan_ids, ["lpn_id"], ["lpn_detail_id"]), items, "item_id"
    )
    return _run_checks(df, "lpn_detail_id", LINE_CHECKS)


def find_history_failures(history: DataFrame, shipments: DataFrame) -> DataFrame:
    """Find history rows with no matching shipment."""
    df = history.join(_shipment_keys(shipments), SHIPMENT, "left")
    return _run_checks(df, SHIPMENT, HISTORY_CHECKS)


def summarise_checks(
    failures: DataFrame, cartons: DataFrame, lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Count the checked and failed rows for each check."""
    table_checks = (
        (cartons, CARTON_CHECKS),
        (lines, LINE_CHECKS),
        (history, HISTORY_CHECKS),
    )
    row_counts = [
        aggregate_by_key(table, [], "count(*) AS rows_checked").selectExpr(
            f"explode(array({', '.join(map(quoted, checks))})) AS check_name",
            "rows_checked",
        )
        for table, checks in table_checks
    ]
    failure_counts = aggregate_by_key(
        failures, ["check_name"], "count(*) AS rows_failed"
    )
    all_checks = reduce(DataFrame.union, row_counts)
    return all_checks.join(failure_counts, "check_name", "left").fillna(
        {"rows_failed": 0}
    )


def _shipment_keys(shipments: DataFrame) -> DataFrame:
    return shipments.selectExpr(SHIPMENT, "true AS shipment_found")


def _run_checks(df: DataFrame, key: str, checks: dict[str, str]) -> DataFrame:
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return df.selectExpr(
        f"explode(array({checks_sql})) AS check_name",
        f"CAST({key} AS STRING) AS row_key",
    ).where("check_name IS NOT NULL")
