from collections import defaultdict


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(row, dict) else getattr(row, key)].append(row)
    return groups


def get_outbound_cartons(export):
    return [
        c
        for c in export.rows("cartons")
        if (c.lpn_type, c.inbound_outbound_indicator) == (1, "O")
    ]


def pallet_root_resolution(export):
    cartons_by_number = group_rows(export.rows("cartons"), "tc_lpn_id")
    for carton in export.rows("cartons"):
        chain, state = [carton], None
        while state is None:
            parent_number = chain[-1].tc_parent_lpn_id
            if parent_number is None:
                state = "complete"
            elif not cartons_by_number[parent_number]:
                state = "broken"
            elif cartons_by_number[parent_number][0] in chain:
                state = "loop"
            else:
                chain.append(cartons_by_number[parent_number][0])
        yield {
            "lpn_id": carton.lpn_id,
            "root_lpn_id": None if state == "loop" else chain[-1].lpn_id,
            "depth": None if state == "loop" else len(chain) - 1,
            "chain_state": state,
        }


def pack_explosion(export):
    bom_edges = group_rows(
        (b for b in export.rows("item_bom") if b.item_id_hdr != b.item_id_dtl),
        "item_id_hdr",
    )

    def find_leaf_items(item_id, quantity, ancestors):
        if item_id in ancestors:
            return [None]
        if not bom_edges[item_id]:
            return [(item_id, quantity, len(ancestors))]
        return [
            leaf
            for edge in bom_edges[item_id]
            for leaf in find_leaf_items(
                edge.item_id_dtl,
                quantity * (edge.quantity_dtl or 0),
                [*ancestors, item_id],
            )
        ]

    shipped_ids = {
        c.lpn_id for c in get_outbound_cartons(export) if c.lpn_facility_status == 90
    }
    contributions_by_item = defaultdict(list)
    for line in export.rows("carton_lines"):
        if line.lpn_id in shipped_ids and line.item_id is not None:
            leaves = find_leaf_items(line.item_id, line.size_value or 0, [])
            for item_id, units, depth in [] if None in leaves else leaves:
                contributions_by_item[item_id].append((units, line.lpn_id, depth))
    for item_id, contributions in contributions_by_item.items():
        units, carton_ids, depths = zip(*contributions)
        yield {
            "item_id": item_id,
            "units": sum(units),
            "carton_count": len(set(carton_ids)),
            "max_depth": max(depths),
        }


def tracking_conflict_groups(export):
    cartons = get_outbound_cartons(export)
    cartons_by_number = group_rows(cartons, "tc_lpn_id")
    cartons_by_tracking = group_rows(
        (c for c in cartons if c.tracking_nbr not in (None, "0")), "tracking_nbr"
    )
    visited = set()
    for root in cartons:
        component, stack = [], [root]
        while stack:
            carton = stack.pop()
            if carton.lpn_id not in visited:
                visited.add(carton.lpn_id)
                component.append(carton)
                stack += cartons_by_number.pop(carton.tc_lpn_id, [])
                stack += cartons_by_tracking.pop(carton.tracking_nbr, [])
        shipment_ids = {c.tc_shipment_id for c in component} - {None}
        for carton in component if len(component) > 1 else []:
            yield {
                "lpn_id": carton.lpn_id,
                "group_id": root.lpn_id,
                "group_size": len(component),
                "group_shipments": len(shipment_ids),
            }
