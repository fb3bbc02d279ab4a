"""Find groups of cartons connected by duplicate carton or tracking numbers."""

from pyspark.sql import DataFrame

from loadbay.operators.cartons import OUTBOUND
from loadbay.operators.graphs import connected_components
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import skew_join
from loadbay.sources.scratch import materialize


def find_conflict_groups(cartons: DataFrame) -> DataFrame:
    """Return outbound cartons that share a number, with their group's id, size and shipment count.

    Cartons are linked to the lowest lpn_id sharing their number (the leader), which avoids a
    pairwise self-join. Each carton has at most two leaders, and only cartons whose leaders differ
    contribute an edge to the connected components step.
    """
    identifiers = (
        cartons.where(OUTBOUND)
        .selectExpr(
            "lpn_id",
            "tc_shipment_id",
            "posexplode(array(tc_lpn_id, nullif(tracking_nbr, '0'))) AS (kind, mark)",
        )
        .where("mark IS NOT NULL")
    )
    leaders = aggregate_by_key(
        identifiers, ["kind", "mark"], "min(lpn_id) AS leader", "count(*) AS bearers"
    )
    members = materialize(
        aggregate_by_key(
            skew_join(
                identifiers,
                leaders.where("bearers > 1"),
                ["kind", "mark"],
                ["lpn_id"],
                "inner",
            ),
            ["lpn_id", "tc_shipment_id"],
            "max(leader) AS high",
            "min(leader) AS low",
        )
    )
    roots = connected_components(
        members.where("high != low").select("high", "low").distinct()
    )
    grouped = skew_join(
        members.selectExpr("lpn_id", "tc_shipment_id", "low AS node"),
        roots,
        ["node"],
        ["lpn_id"],
    ).selectExpr("lpn_id", "tc_shipment_id", "coalesce(root, node) AS group_id")
    group_stats = aggregate_by_key(
        grouped,
        ["group_id"],
        "count(*) AS group_size",
        "count(DISTINCT tc_shipment_id) AS group_shipments",
    )
    return skew_join(grouped, group_stats, ["group_id"], ["lpn_id"]).select(
        "lpn_id", "group_id", "group_size", "group_shipments"
    )
