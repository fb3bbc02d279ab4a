"""Reports that span several logs, built from each log's row-by-row results."""

from collections import defaultdict
from datetime import datetime

from tests.brute_force import carrier, notices
from tests.brute_force.cartons import group_rows, get_outbound_cartons


def follow_export(export):
    states_by_carton = {
        row["lpn_id"]: row for row in carrier.label_state_replay(export)
    }
    valid_notices = [
        row for row in notices.asn_message_totals(export) if row["status"] == "ok"
    ]
    notices_by_shipment = group_rows(valid_notices, "reference_id")
    for shipment, cartons in group_rows(
        get_outbound_cartons(export), "tc_shipment_id"
    ).items():
        states = [states_by_carton[carton.lpn_id] for carton in cartons]
        notices_by_type = group_rows(notices_by_shipment[shipment], "msg_type")
        if shipment is not None:
            yield {
                "tc_shipment_id": shipment,
                "carton_count": len(cartons),
                "shipped": sum(carton.lpn_facility_status == 90 for carton in cartons),
                "tracked": sum(state["tracking_nbr"] is not None for state in states),
                "labelled": sum(state["doc_url"] is not None for state in states),
                "notices": len(notices_by_shipment[shipment]),
                "lpn_qty": sum(
                    row["quantity"] for row in notices_by_type[notices.BY_CARTON]
                ),
                "po_qty": sum(
                    row["quantity"] for row in notices_by_type[notices.BY_ORDER]
                ),
            }


def _get_carton_references(export):
    """Yield (carton number, source, source ID, event time, detail) for each carton reference."""
    known_cartons = {carton.tc_lpn_id for carton in export.rows("cartons")}
    for scan in (
        s for s in export.rows("dock_scans") if s.ref_field_1 in known_cartons
    ):
        yield scan.ref_field_1, "scan", scan.scan_id, scan.mod_date_time, scan.menu_optn_name

    start_times = carrier.get_command_start_times(export)
    cartons_by_feed = group_rows(export.by_sql("carton_list_split"), "feed_id")
    for command in export.by_sql("accepted_commands"):
        feed_id, command_type = command["feed_id"], command["command_type"]
        carton_numbers = [row["carton_number"] for row in cartons_by_feed[feed_id]] or [
            command["command_value"]
        ]
        if command_type not in ("LoadShipUnits", "ManifestTrailer", "LoadAndInvoice"):
            yield from (
                (number, "command", feed_id, start_times[feed_id], command_type)
                for number in carton_numbers
            )

    spool_cartons = {
        row["feed_id"]: row["carton_number"]
        for row in export.by_sql("spool_file_routing")
    }
    for row in export.rows("command_feed"):
        yield spool_cartons.get(
            row.feed_id
        ), "print_file", row.feed_id, row.received_dttm, row.source_name
    for carton_number, replies in carrier.replies(export).items():
        for reply in replies:
            yield carton_number, reply["kind"], reply["req_resp_id"], reply[
                "created_dttm"
            ], reply["outcome"]
    for doc in (d for d in export.rows("label_docs") if d.doc_type == "1"):
        yield doc.object_id, "label", doc.doc_id, doc.created_dttm, doc.doc_url

    totals = {row["message_id"]: row for row in notices.asn_message_totals(export)}
    for line in notices.asn_lines(export):
        event_fields = map(
            totals[line["message_id"]].get,
            ("message_id", "created_dttm", "reference_id"),
        )
        yield line["carton_number"], "notice", *event_fields


def carton_trace(export):
    events_by_carton = defaultdict(set)
    for carton_number, *event in _get_carton_references(export):
        events_by_carton[carton_number].add(tuple(event))
    for carton_number in events_by_carton.keys() - {None}:
        sorted_events = sorted(
            events_by_carton[carton_number],
            key=lambda event: (event[2] or datetime.max, *event[:2]),
        )
        for seq_no, event in enumerate(sorted_events, 1):
            event_fields = dict(
                zip(("source", "source_id", "event_time", "detail"), event)
            )
            yield {"carton_number": carton_number, "seq_no": seq_no, **event_fields}
