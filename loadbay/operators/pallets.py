"""Resolve the root pallet of each carton at any nesting depth."""

from pyspark.sql import DataFrame

from loadbay.operators.grouping import first_by
from loadbay.operators.joins import skew_join
from loadbay.sources.scratch import materialize

_TRAVERSAL_COLUMNS = ("root_lpn_id", "depth", "parent", "chain_state")


def find_pallet_roots(cartons: DataFrame) -> DataFrame:
    """Return each row's root, depth and ancestor chain state (complete, broken or loop).

    Uses pointer jumping over parent rows only, doubling the distance covered in each iteration.
    All other rows are then resolved with a single join to the result.
    """
    chains = cartons.selectExpr(
        "lpn_id",
        "tc_lpn_id AS number",
        "lpn_id AS root_lpn_id",
        "0L AS depth",
        "tc_parent_lpn_id AS parent",
        "IF(tc_parent_lpn_id IS NULL, 'complete', 'open') AS chain_state",
    )
    parent_keys = (
        chains.where("parent IS NOT NULL").selectExpr("parent AS number").distinct()
    )
    parents = skew_join(chains, parent_keys, ["number"], ["lpn_id"], "left_semi")
    pallets = materialize(first_by(parents, ["number"], "lpn_id", _TRAVERSAL_COLUMNS))

    # Each iteration resolves the shortest open acyclic chain, so no progress means only cycles remain.
    previous_count = None
    open_count = pallets.where("chain_state = 'open'").count()
    while open_count not in (0, previous_count):
        pallets = materialize(_extend_ancestor_chains(pallets, pallets, "number"))
        previous_count = open_count
        open_count = pallets.where("chain_state = 'open'").count()

    return _extend_ancestor_chains(chains, pallets, "lpn_id").selectExpr(
        "lpn_id",
        "IF(chain_state = 'open', NULL, root_lpn_id) AS root_lpn_id",
        "CAST(IF(chain_state = 'open', NULL, depth) AS INT) AS depth",
        "IF(chain_state = 'open', 'loop', chain_state) AS chain_state",
    )


def _extend_ancestor_chains(
    chains: DataFrame, pallets: DataFrame, key: str
) -> DataFrame:
    """Extend each open chain with its next parent and that parent's known ancestors."""
    ancestors = pallets.selectExpr(
        "number AS parent", f"struct({', '.join(_TRAVERSAL_COLUMNS)}) AS above"
    )
    extended = skew_join(
        chains.where("chain_state = 'open'"), ancestors, ["parent"], [key]
    ).selectExpr(
        key,
        "coalesce(above.root_lpn_id, root_lpn_id) AS root_lpn_id",
        "depth + coalesce(above.depth + 1, 0) AS depth",
        "above.parent",
        "coalesce(above.chain_state, 'broken') AS chain_state",
    )
    return (
        chains.where("chain_state != 'open'")
        .select(key, *_TRAVERSAL_COLUMNS)
        .unionByName(extended)
    )
