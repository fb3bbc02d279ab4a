"""Carton label jobs: URL lookup, printer markup and coverage audit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import labels
from loadbay.operators.cartons import get_first_carton_per_number_or_null
from loadbay.operators.joins import filter_by_keys_with_placeholders
from loadbay.sources.warehouse import Warehouse


def carton_label_url(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    numbers: Sequence[str] | None = None,
) -> DataFrame:
    """Return the label URL per carton number, falling back to tracking number, then carton number.

    `numbers` filters the result; a number with neither a label nor an outbound carton gets '0'.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    cartons = filter_by_keys_with_placeholders(warehouse.cartons, "tc_lpn_id", numbers)
    tracking_numbers = get_first_carton_per_number_or_null(cartons, "tracking_nbr")
    return labels.with_label_value(tracking_numbers, warehouse.docs).drop(
        "lpn_id", "tracking_nbr"
    )


def carton_label_text(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the printer markup for every carton with a known facility, in both layouts."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    labelled = labels.with_label(
        warehouse.cartons, warehouse.facilities, warehouse.setup
    )
    return labelled.where("label IS NOT NULL").selectExpr(
        "lpn_id",
        f"{labels.label_markup(labels.STANDARD_LAYOUT)} AS label_text",
        f"{labels.label_markup(labels.LOW_LAYOUT)} AS low_label_text",
    )


def error_label_text(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    numbers: Sequence[str] | None = None,
    message: str | None = None,
) -> DataFrame:
    """Build the error label that tells the packer why a carton gets no shipping label.

    `numbers` filters the result. If `message` is set, each of them gets a label with that message.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    cartons = filter_by_keys_with_placeholders(warehouse.cartons, "tc_lpn_id", numbers)
    resolved_cartons = labels.resolve_vias_and_labels(
        cartons, warehouse.facilities, warehouse.setup
    )
    return labels.build_error_labels(resolved_cartons, message)


def label_coverage_audit(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the loaded cartons missing a tracking number or a usable label, per store."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    return labels.compute_label_coverage(
        warehouse.cartons, warehouse.docs, warehouse.facilities
    )
