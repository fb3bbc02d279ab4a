from collections import Counter
from datetime import datetime
from functools import cache

from tests.brute_force.cartons import group_rows
from tests.brute_force.trees import children, first, parse, text, parse_int

BY_CARTON, BY_ORDER = "LPNLevelASN", "POLevelASN"


def _parse_asns(message):
    return children(first(parse(message.xml_body), "tXML", "Message"), "ASN")


def _extract_raw_lines(message):
    """Yield the raw (shipment, carton, item, order, quantity) text of each ASN line."""
    for asn in _parse_asns(message):
        shipment = text(asn, "ShipmentID")
        for lpn in children(asn, "LPN") if message.msg_type == BY_CARTON else []:
            for line in children(lpn, "LPNDetail"):
                quantity = text(line, "LPNDetailQuantity", "ShippedAsnQuantity")
                yield shipment, text(lpn, "LPNID"), text(
                    line, "ItemName"
                ), None, quantity
        for line in children(asn, "ASNDetail") if message.msg_type == BY_ORDER else []:
            order = text(line, "PurchaseOrderID")
            yield shipment, None, None, order, text(line, "Quantity", "ShippedQty")


def _parse_quantity(value):
    return parse_int(value, r"-?\d{1,5}")


def _resolve_reference(message):
    is_eligible = (message.msg_type, message.result_code) == (BY_CARTON, 25)
    is_eligible |= (message.msg_type, message.is_msg_stored) == (BY_ORDER, 1)
    if message.reference_id or not is_eligible:
        return message.reference_id, "kept"
    if not (asns := _parse_asns(message)):
        return ("ERROR" if message.msg_type == BY_CARTON else None), "error"
    shipment = text(asns[0], "ShipmentID")
    return shipment, ("filled" if shipment else "no_id")


def asn_reference_backfill(export):
    for message in export.rows("asn_messages"):
        reference, outcome = _resolve_reference(message)
        yield {
            "message_id": message.message_id,
            "msg_type": message.msg_type,
            "reference_id": reference,
            "outcome": outcome,
        }


def asn_lines(export):
    for message in export.rows("asn_messages"):
        for seq_no, (shipment, carton, item, order, quantity) in enumerate(
            _extract_raw_lines(message), 1
        ):
            yield {
                "message_id": message.message_id,
                "seq_no": seq_no,
                "msg_type": message.msg_type,
                "tc_shipment_id": shipment,
                "carton_number": carton,
                "item_name": item,
                "order_number": order,
                "shipped_qty": _parse_quantity(quantity),
            }


def asn_message_totals(export):
    for message in export.rows("asn_messages"):
        if message.msg_type not in (BY_CARTON, BY_ORDER):
            continue
        lines = list(_extract_raw_lines(message))
        error_flags = {
            "malformed": parse(message.xml_body) is None,
            "no_lines": not lines,
            "bad_quantity": any(
                line[4] and _parse_quantity(line[4]) is None for line in lines
            ),
            "several_shipments": len({line[0] for line in lines}) > 1,
        }
        status = next((name for name, failed in error_flags.items() if failed), "ok")
        carton_count = len({line[1] for line in lines} - {None})
        yield {
            "message_id": message.message_id,
            "msg_type": message.msg_type,
            "reference_id": _resolve_reference(message)[0],
            "created_dttm": message.created_dttm,
            "status": status,
            "cartons": (
                carton_count
                if (status, message.msg_type) == ("ok", BY_CARTON)
                else None
            ),
            "quantity": (
                sum(_parse_quantity(line[4]) or 0 for line in lines)
                if status == "ok"
                else None
            ),
        }


@cache
def _group_valid_notices(export):
    return group_rows(
        (n for n in asn_message_totals(export) if n["status"] == "ok"), "reference_id"
    )


def sum_eligible_notices(export, row, kind):
    """Return a history row's eligible notices of type `kind` with their carton and quantity totals."""
    notices = [
        n
        for n in _group_valid_notices(export)[row.tc_shipment_id]
        if n["msg_type"] == kind and n["created_dttm"] and row.invoice_date
        if n["created_dttm"] > row.invoice_date
    ]
    return (
        notices,
        sum(n["cartons"] or 0 for n in notices),
        sum(n["quantity"] for n in notices),
    )


def carton_totals_match(export, row):
    return sum_eligible_notices(export, row, BY_CARTON)[1:] == (
        row.cartons,
        row.nominal_qty,
    )


def asn_lpn_check(export):
    for row in export.rows("shipment_history"):
        if row.shipment_status in (81, 82):
            notices, carton_count, quantity = sum_eligible_notices(
                export, row, BY_CARTON
            )
            status, verification_code = (
                (83, "L") if carton_totals_match(export, row) else (82, "K")
            )
            yield {
                "tc_shipment_id": row.tc_shipment_id,
                "notices": len(notices),
                "asn_cartons": carton_count,
                "asn_qty": quantity,
                "shipment_status": status,
                "invoice_verified": verification_code,
            }


def asn_po_check(export):
    for row in export.rows("shipment_history"):
        if row.shipment_status in (83, 84):
            notices, _, quantity = sum_eligible_notices(export, row, BY_ORDER)
            status, verification_code = (
                (85, "Y") if quantity == row.nominal_qty else (84, "O")
            )
            yield {
                "tc_shipment_id": row.tc_shipment_id,
                "notices": len(notices),
                "asn_qty": quantity,
                "shipment_status": status,
                "invoice_verified": verification_code,
            }


def asn_verify_stream(export):
    for row in export.rows("shipment_history"):
        carton_notices, carton_count, lpn_qty = sum_eligible_notices(
            export, row, BY_CARTON
        )
        order_notices, _, po_qty = sum_eligible_notices(export, row, BY_ORDER)
        if row.shipment_status in (81, 82, 83, 84) and carton_notices + order_notices:
            yield {
                "tc_shipment_id": row.tc_shipment_id,
                "notices": len(carton_notices + order_notices),
                "asn_cartons": carton_count,
                "lpn_qty": lpn_qty,
                "po_qty": po_qty,
                "verified": carton_count == row.cartons
                and lpn_qty == po_qty == row.nominal_qty,
            }


def asn_carton_discrepancies(export):
    lines_by_message = group_rows(asn_lines(export), "message_id")
    lines_by_carton = group_rows(export.rows("carton_lines"), "lpn_id")
    cartons_by_shipment = group_rows(export.rows("cartons"), "tc_shipment_id")
    for row in export.rows("shipment_history"):
        warehouse_totals = Counter()
        asn_totals = Counter()
        for carton in (
            cartons_by_shipment[row.tc_shipment_id] if row.invoice_date else []
        ):
            if (
                carton.inbound_outbound_indicator == "O"
                and carton.lpn_facility_status in (50, 90)
            ):
                for line in lines_by_carton[carton.lpn_id]:
                    warehouse_totals[carton.tc_lpn_id] += line.size_value or 0
        for notice in sum_eligible_notices(export, row, BY_CARTON)[0]:
            for line in lines_by_message[notice["message_id"]]:
                asn_totals[line["carton_number"]] += line["shipped_qty"] or 0
        for carton_number in {*warehouse_totals, *asn_totals} - {None}:
            warehouse_qty = warehouse_totals.get(carton_number)
            asn_qty = asn_totals.get(carton_number)
            missing_issue = "not_on_board" if warehouse_qty is None else "not_announced"
            if warehouse_qty != asn_qty:
                yield {
                    "tc_shipment_id": row.tc_shipment_id,
                    "carton_number": carton_number,
                    "warehouse_qty": warehouse_qty,
                    "asn_qty": asn_qty,
                    "issue": (
                        missing_issue
                        if None in (warehouse_qty, asn_qty)
                        else "quantity"
                    ),
                }


def asn_resend_audit(export):
    messages_by_id = {m.message_id: m for m in export.rows("asn_messages")}
    valid_notices = [
        n
        for n in asn_message_totals(export)
        if n["status"] == "ok" and n["reference_id"]
    ]
    output_columns = (
        "message_id",
        "msg_type",
        "reference_id",
        "created_dttm",
        "quantity",
    )
    original_ids = {}
    for notice in sorted(
        valid_notices,
        key=lambda n: (n["created_dttm"] or datetime.max, n["message_id"]),
    ):
        dedup_key = (
            notice["reference_id"],
            notice["msg_type"],
            *_extract_raw_lines(messages_by_id[notice["message_id"]]),
        )
        if (
            original_ids.setdefault(dedup_key, notice["message_id"])
            != notice["message_id"]
        ):
            yield {
                "original_id": original_ids[dedup_key],
                **{column: notice[column] for column in output_columns},
            }
