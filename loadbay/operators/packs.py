"""Explode nested packs into their base items using the bill of materials (BOM)."""

from pyspark.sql import DataFrame

from loadbay.operators.cartons import SHIPPED
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import join_dimension, skew_join
from loadbay.sources.scratch import materialize

# Factors can overflow in a cycle. Overflow yields null, which is propagated through sums.
_PATH_AGGREGATES = (
    "IF(count(factor) = count(*), try_sum(factor), NULL) AS factor",
    "max(depth) AS depth",
)


def explode_bom(bom: DataFrame) -> DataFrame:
    """Return each pack's base items (`part`) with their quantity per pack and maximum depth.

    Packs that reach a cycle retain rows where `is_pack` is true. Each iteration doubles the depth
    expanded, and paths with the same endpoints are merged immediately rather than enumerated.
    """
    edges = bom.where("item_id_dtl != item_id_hdr").selectExpr(
        "item_id_hdr AS item_id",
        "item_id_dtl AS part",
        "CAST(coalesce(quantity_dtl, 0) AS BIGINT) AS factor",
        "1L AS depth",
    )
    packs = edges.selectExpr("item_id AS part", "true AS is_pack").distinct()
    paths = _merge_paths(edges.join(packs, "part", "left").fillna({"is_pack": False}))

    # Each iteration resolves the shallowest acyclic pack, so no progress means only cycles remain.
    previous_count = None
    unresolved_count = find_unresolved_packs(paths).count()
    while unresolved_count not in (0, previous_count):
        child_paths = paths.selectExpr(
            "item_id AS part", "struct(part, is_pack, factor, depth) AS held"
        )
        paths = _merge_paths(
            skew_join(paths, child_paths, ["part"], ["item_id"]).selectExpr(
                "item_id",
                "IF(is_pack, held.part, part) AS part",
                "IF(is_pack, held.is_pack, false) AS is_pack",
                "IF(is_pack, try_multiply(factor, held.factor), factor) AS factor",
                "IF(is_pack, depth + held.depth, depth) AS depth",
            )
        )
        previous_count = unresolved_count
        unresolved_count = find_unresolved_packs(paths).count()
    return paths


def find_unresolved_packs(paths: DataFrame) -> DataFrame:
    """Return packs that still contain packs; after `explode_bom`, these all reach a cycle."""
    return paths.where("is_pack").select("item_id").distinct()


def aggregate_shipped_base_items(
    cartons: DataFrame, lines: DataFrame, paths: DataFrame
) -> DataFrame:
    """Return total units, carton count and maximum nesting depth for each shipped base item."""
    shipped_lines = skew_join(
        lines.where("item_id IS NOT NULL"),
        cartons.where(SHIPPED).select("lpn_id"),
        ["lpn_id"],
        ["lpn_detail_id"],
        "left_semi",
    )
    shipped_lines = join_dimension(
        shipped_lines,
        find_unresolved_packs(paths),
        "item_id",
        "left_anti",
        ["lpn_detail_id"],
    )
    overflow_error = (
        "raise_error('the units in item ' || item_id || ' do not fit a bigint')"
    )
    base_items = join_dimension(
        shipped_lines, paths, "item_id", row_id=["lpn_detail_id"]
    ).selectExpr(
        "coalesce(part, item_id) AS item_id",
        "lpn_id",
        f"coalesce(size_value, 0) * IF(part IS NULL, 1, coalesce(factor, {overflow_error})) AS units",
        "CAST(coalesce(depth, 0) AS INT) AS depth",
    )
    return aggregate_by_key(
        base_items,
        ["item_id"],
        "sum(units) AS units",
        "count(DISTINCT lpn_id) AS carton_count",
        "max(depth) AS max_depth",
    )


def _merge_paths(paths: DataFrame) -> DataFrame:
    return materialize(
        aggregate_by_key(paths, ["item_id", "part", "is_pack"], *_PATH_AGGREGATES)
    )
