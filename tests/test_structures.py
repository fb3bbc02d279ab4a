"""Tests for deep hierarchies and long chains, which small random datasets do not cover."""

import random

from loadbay.plans.cartons import structure
from loadbay.sources.problems import ERRORS
from tests.expected import compute_expected_rows
from tests.support.results import assert_same_rows, stored, values

DEPTH = 70
SHIPPED_CARTON = {
    "lpn_type": 1,
    "inbound_outbound_indicator": "O",
    "lpn_facility_status": 90,
}


def test_pallet_root_resolution_handles_deep_chains_missing_parents_and_cycles(
    spark, export
):
    root_parents = {"whole": None, "broken": "nowhere", "ring": f"ring{DEPTH // 2}"}
    edges = [
        (f"{name}{n}", f"{name}{n - 1}" if n else root_parent)
        for name, root_parent in root_parents.items()
        for n in range(DEPTH)
    ]
    export.add(
        cartons=[
            {"lpn_id": n, "tc_lpn_id": child, "tc_parent_lpn_id": parent}
            for n, (child, parent) in enumerate([*edges, ("self", "self")])
        ]
    )
    actual_df = structure.pallet_root_resolution(spark, export)
    assert_same_rows(actual_df, compute_expected_rows("pallet_root_resolution", export))


def test_long_chain_of_shared_identifiers_forms_one_connected_component(spark, export):
    ids = random.Random(3).sample(range(1000), DEPTH)
    export.add(
        cartons=[
            {
                "lpn_id": lpn_id,
                "tc_lpn_id": str(n // 2),
                "tracking_nbr": f"T{(n + 1) // 2}",
                **SHIPPED_CARTON,
            }
            for n, lpn_id in enumerate(ids)
        ]
    )
    groups_df = structure.tracking_conflict_groups(spark, export)
    assert values(groups_df, "group_id", "group_size") == [(min(ids), DEPTH)] * DEPTH


def test_pack_explosion_expands_deep_bom_despite_cycle_with_quantity_overflow(
    spark, export, store
):
    edges = [(n + 1, n, 2 if n < 5 else 1) for n in range(DEPTH)] + [
        (-1, -2, 1000),
        (-2, -1, 1000),
        (-3, -1, 1),
    ]
    export.add(
        item_bom=[
            {
                "bom_id": n,
                "item_id_hdr": pack,
                "item_id_dtl": component,
                "quantity_dtl": quantity,
            }
            for n, (pack, component, quantity) in enumerate([*edges, (-1, 0, 1)])
        ],
        cartons=[{"lpn_id": 1, "tc_lpn_id": "A", **SHIPPED_CARTON}],
        carton_lines=[
            {"lpn_detail_id": i, "lpn_id": 1, "item_id": i, "size_value": 3}
            for i in (DEPTH, -3)
        ],
    )
    assert values(structure.pack_explosion(spark, export, store)) == [
        (0, 3 * 2**5, 1, DEPTH)
    ]
    assert values(stored(spark, export, store, ERRORS), "subject_id") == [
        "-1",
        "-2",
        "-3",
    ]
