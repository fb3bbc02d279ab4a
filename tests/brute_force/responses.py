from collections import Counter, defaultdict
from decimal import Decimal

from tests.brute_force.cartons import group_rows, get_outbound_cartons
from tests.brute_force.trees import children, first, parse, text, parse_int
from tests.support.documents import RESULT_DOCUMENTS


def _get_operation(row):
    if row.message_context == "MANIFEST TRAILER" and "LoadShipUnitsResponse" in (
        row.message or ""
    ):
        return "LOAD SHIP UNITS"
    return row.message_context


def _parse_result_documents(export, context, name):
    """Yield (common columns, failure flag, result document) for each response to the operation."""
    for row in export.rows("carrier_messages"):
        if row.msg_type == "RESPONSE" and _get_operation(row) == context:
            path = (
                "Envelope",
                "Body",
                f"{name}Response",
                f"{name}Result",
                RESULT_DOCUMENTS[name],
            )
            common = {"req_resp_id": row.req_resp_id, "created_dttm": row.created_dttm}
            yield common, "ERROR" in (row.message or ""), first(
                parse(row.message), *path
            )


def parse_create_response(export):
    for common, failed, doc in _parse_result_documents(
        export, "CREATE SHIP UNITS", "CreateShipUnits"
    ):
        rows = children(doc, "SHIP_UNIT_SHIP_INFO_ROW")
        result_nodes = [
            first(row, "ERROR" if failed else "SHIP_UNIT_SHIP_INFO") for row in rows
        ]
        for seq_no, node in enumerate(
            [node for node in result_nodes if node] or [None], 1
        ):
            error, info = (node, None) if failed else (None, node)
            yield {
                **common,
                "seq_no": seq_no,
                "outcome": "error" if error else "ok" if info else "unreadable",
                "carton_number": text(node, "CartonNumber"),
                "ship_via": text(info, "ShipVia"),
                "tracking_nbr": text(info, "TrackingNumber"),
                "label_url": text(info, "LABEL", "LabelURL"),
                "error_number": text(error, "Number"),
                "error_text": text(error, "Description"),
            }


def parse_cancel_response(export):
    for common, failed, doc in _parse_result_documents(
        export, "CANCEL SHIP UNITS", "CancelShipUnits"
    ):
        row = first(doc, "SHIP_UNIT_RESULT_ROW")
        carton_number = text(row, "CartonNumber") or text(row, "ERROR", "CartonNumber")
        yield {
            **common,
            "outcome": "error" if failed else "ok" if carton_number else "unreadable",
            "carton_number": carton_number,
            "result_value": "1" if failed else carton_number,
        }


def _parse_trailer_result(doc, failed, success_node, count):
    node = first(doc, "ERROR") if failed else success_node
    number = parse_int(text(node, "Number" if failed else count), r"\d{1,9}")
    if number is None:
        return {"outcome": "unreadable", "tc_shipment_id": None, "result_code": None}
    return {
        "outcome": "error" if failed else "ok",
        "tc_shipment_id": text(node, "TrailerNumber"),
        "result_code": {547: -547}.get(number, 0) if failed else number,
    }


def parse_load_response(export):
    for common, failed, doc in _parse_result_documents(
        export, "LOAD SHIP UNITS", "LoadShipUnits"
    ):
        yield common | _parse_trailer_result(
            doc, failed, first(doc, "TRAILER_INFO"), "TotalUnitCount"
        )


def parse_manifest_response(export):
    for common, failed, doc in _parse_result_documents(
        export, "MANIFEST TRAILER", "ManifestTrailer"
    ):
        result = _parse_trailer_result(doc, failed, doc, "TotalErrorCount")
        reports = [
            (text(r, "Type"), text(r, "ReportURL")) for r in children(doc, "REPORT")
        ]
        if result["outcome"] != "ok":
            reports = [(None, None)]
        for seq_no, (report_type, url) in enumerate(
            reports or [("CARRIER", "No URL in Response")], 1
        ):
            yield {
                **common,
                **result,
                "seq_no": seq_no,
                "report_type": report_type,
                "report_url": url,
            }


def manifest_reconciliation(export):
    latest_manifests = {}
    manifests = _parse_result_documents(export, "MANIFEST TRAILER", "ManifestTrailer")
    for common, failed, doc in sorted(
        manifests, key=lambda manifest: manifest[0]["created_dttm"]
    ):
        result = _parse_trailer_result(doc, failed, doc, "TotalErrorCount")
        if result["outcome"] == "ok" and result["tc_shipment_id"]:
            latest_manifests[result["tc_shipment_id"]] = common["req_resp_id"], doc
    shipped_cartons = group_rows(
        (c for c in get_outbound_cartons(export) if c.lpn_facility_status == 90),
        "tc_shipment_id",
    )
    for shipment, (req_resp_id, doc) in latest_manifests.items():
        manifested_cartons = parse_int(text(doc, "TotalShipUnitCount"), r"\d{1,9}")
        raw_weight = text(doc, "TotalWeight") or ""
        manifested_weight = Decimal(raw_weight) if raw_weight[:1].isdigit() else None
        weights = [
            c.weight if (c.weight or 0) > 0 else c.estimated_weight
            for c in shipped_cartons[shipment]
        ]
        non_null_weights = [weight for weight in weights if weight is not None]
        yield {
            "tc_shipment_id": shipment,
            "req_resp_id": req_resp_id,
            "manifested_cartons": manifested_cartons,
            "manifested_weight": manifested_weight,
            "shipped_cartons": len(weights),
            "shipped_weight": sum(non_null_weights) if non_null_weights else None,
            "carton_gap": (
                None
                if manifested_cartons is None
                else manifested_cartons - len(weights)
            ),
            "weight_gap": (
                manifested_weight - sum(non_null_weights)
                if non_null_weights and manifested_weight is not None
                else None
            ),
        }


def carrier_error_summary(export):
    daily_messages = defaultdict(list)
    for row in export.rows("carrier_messages"):
        if row.msg_type == "RESPONSE":
            daily_messages[_get_operation(row), row.created_dttm.date()].append(
                row.message or ""
            )
    for (operation, day), responses in daily_messages.items():
        week_messages = [
            message
            for (other_operation, other_day), messages in daily_messages.items()
            if other_operation == operation and 0 <= (day - other_day).days <= 6
            for message in messages
        ]
        failures = [parse(message) for message in responses if "ERROR" in message]
        error_nodes = [
            doc.getElementsByTagNameNS("*", "ERROR") for doc in failures if doc
        ]
        error_counts = Counter(
            filter(None, (text(nodes[0], "Number") for nodes in error_nodes if nodes))
        )
        yield {
            "operation": operation,
            "log_date": day,
            "responses": len(responses),
            "errors": len(failures),
            "error_share": len(failures) / len(responses),
            "week_error_share": sum("ERROR" in message for message in week_messages)
            / len(week_messages),
            "top_error": min(
                error_counts, key=lambda code: (-error_counts[code], code), default=None
            ),
        }
