"""Carton data for carrier and customs documents: addresses, declared value and contents."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import addresses, customs
from loadbay.operators.cartons import INTERNATIONAL, OUTBOUND, compute_declared_values
from loadbay.sources.warehouse import Warehouse

OUTBOUND_INTERNATIONAL = f"{OUTBOUND} AND {INTERNATIONAL}"


def deliver_to_address(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the delivery address for every outbound carton with a known store."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    outbound = warehouse.cartons.where(OUTBOUND)
    return addresses.with_delivery_address(
        outbound, warehouse.facilities, "inner"
    ).selectExpr(
        "lpn_id", "company_name", "zip_code", "country", "delivery_xml AS address_xml"
    )


def return_address(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up the ship point and build the return address for every international carton."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    intl_cartons = warehouse.cartons.where(OUTBOUND_INTERNATIONAL)
    return addresses.with_return_address(intl_cartons, warehouse.facilities).selectExpr(
        "lpn_id", "shippoint_id", "return_alias", "return_xml AS address_xml"
    )


def carton_declared_value(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each outbound carton's declared value at order prices and count unpriced lines."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    return compute_declared_values(warehouse.cartons, warehouse.lines)


def customs_items(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the dutiable items in every international carton, by line and component."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    intl_cartons = warehouse.cartons.where(OUTBOUND_INTERNATIONAL)
    items = customs.get_dutiable_items(
        intl_cartons, warehouse.lines, warehouse.bom, warehouse.setup
    )
    return items.drop("description", "hts_description", "size_value")


def customs_declaration(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the customs declaration for every international carton."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    intl_cartons = warehouse.cartons.where(OUTBOUND_INTERNATIONAL).select("lpn_id")
    return customs.build_declarations(
        intl_cartons, warehouse.lines, warehouse.bom, warehouse.setup
    )
