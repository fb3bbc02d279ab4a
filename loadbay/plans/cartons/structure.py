"""Carton and item relationships: pallet hierarchies, packs, number conflicts and frequent items."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import conflicts, packs, pallets, volumes
from loadbay.sources.problems import record_errors, build_error_entries
from loadbay.sources.warehouse import Warehouse


def pallet_root_resolution(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve every carton's root pallet, and detect broken parent chains and cycles."""
    return pallets.find_pallet_roots(Warehouse(spark, export_dir, store_dir).cartons)


def pack_explosion(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode shipped packs into their base items using the bill of materials (BOM).

    Items whose BOM leads to a cycle are excluded and recorded as errors.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    bom_paths = packs.explode_bom(warehouse.bom)
    cycle_errors = build_error_entries(
        packs.find_unresolved_packs(bom_paths), "item", "item_id", "'reaches_loop'"
    )
    record_errors(warehouse, "pack_explosion", cycle_errors)
    return packs.aggregate_shipped_base_items(
        warehouse.cartons, warehouse.lines, bom_paths
    )


def tracking_conflict_groups(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group cartons connected by reused numbers, since cancelling one affects the others."""
    return conflicts.find_conflict_groups(
        Warehouse(spark, export_dir, store_dir).cartons
    )


def approx_heavy_items(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate which items appear on at least 0.1% of lines and report their data completeness."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    return volumes.find_frequent_items(warehouse.lines, warehouse.bom)
