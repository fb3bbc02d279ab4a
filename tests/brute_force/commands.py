"""Reference implementations that process commands one at a time, reusing the feed jobs' payloads."""

from datetime import timedelta
from operator import itemgetter

from loadbay.functions.times import DEFAULT_AS_OF
from tests.brute_force import carrier
from tests.brute_force.cartons import group_rows, get_outbound_cartons

_VIA_ACTIONS = {
    "ERRR": "error_label",
    "DFLT": "error_label",
    "LOAD": "loaded_label",
    "SHPD": "shipped_label",
    "UGRD": "upgrade",
} | dict.fromkeys(("INTL", "CLSD", "NSTR", "LTLR"), "notice_label")


def _query_with_feed(export, query_name, lines):
    """Run a query with the command feed replaced by `lines`, a mapping of feed ID to payload."""
    metadata = {"channel": "LINE", "received_dttm": DEFAULT_AS_OF}
    feed = [
        {"feed_id": feed_id, "payload": line, **metadata}
        for feed_id, line in lines.items()
    ]
    return export.by_sql_with(query_name, command_feed=feed)


def upgrade_create_job(export):
    start_times = carrier.get_command_start_times(export)
    upgrades = {
        r["feed_id"]: r["carton_number"] for r in carrier.upgrade_ship_unit_job(export)
    }
    lines = {
        feed_id: f" : CreateShipUnit|{number}|0|"
        for feed_id, number in upgrades.items()
    }
    for create_request in _query_with_feed(export, "create_ship_unit_job", lines):
        feed_id = create_request["feed_id"]
        cancel_response = carrier.find_next_response(
            export, upgrades[feed_id], "cancel", start_times[feed_id]
        )
        if not cancel_response or cancel_response["outcome"] == "error":
            state, create_request = "refused" if cancel_response else "unconfirmed", {}
        else:
            state = "rejected" if create_request["route"] == "rejected" else "sent"
        yield {
            "feed_id": feed_id,
            "carton_number": upgrades[feed_id],
            "cancel_id": cancel_response and cancel_response["req_resp_id"],
            "upgrade_state": state,
            **{
                column: create_request.get(column)
                for column in ("route", "session_id", "payload")
            },
        }


def queued_command_job(export):
    follow_ups = {
        "create": "CreateShipUnit",
        "upgrade": "CancelShipUnit",
        "get_label": "Label",
    }
    queue = {
        ("invoice_sweep", row["file_name"], "LoadAndInvoice", row["tc_shipment_id"])
        for row in export.by_sql("invoice_sweep")
    }
    for row in export.by_sql("ltl_cancel_sweep"):
        queue.add(
            ("ltl_cancel_sweep", row["file_name"], "CancelShipUnit", row["tc_lpn_id"])
        )
    for row in export.by_sql("print_label_job"):
        if command_type := follow_ups.get(row["label_action"]):
            queue.add(
                (
                    "print_label_job",
                    str(row["feed_id"]),
                    command_type,
                    row["carton_number"],
                )
            )
    lines = {
        feed_id: f" : {command_type}|{subject}|0|"
        for feed_id, (_, _, command_type, subject) in enumerate(queue)
    }
    creates, cancels, manifests = (
        group_rows(_query_with_feed(export, job, lines), "feed_id")
        for job in (
            "create_ship_unit_job",
            "cancel_ship_unit_job",
            "manifest_trailer_job",
        )
    )
    loads = group_rows(
        _query_with_feed(export, "load_trailer_job", lines), "tc_shipment_id"
    )
    for feed_id, (origin, command_key, command_type, subject) in enumerate(queue):
        parts = (
            sorted(loads[subject], key=lambda row: row["part_num"])
            if manifests[feed_id]
            else []
        )
        requests = [("load", row) for row in parts] + [
            ("manifest", row) for row in manifests[feed_id]
        ]
        requests += [
            ("create", row) for row in creates[feed_id] if row["route"] != "rejected"
        ]
        requests += [("cancel", row) for row in cancels[feed_id]]
        requests += [("get_label", {})] if command_type == "Label" else []
        for seq_no, (operation, row) in enumerate(requests, 1):
            request_fields = {
                "session_id": row.get("session_id"),
                "payload": row.get("payload"),
            }
            command_fields = {
                "origin": origin,
                "command_key": command_key,
                "subject": subject,
            }
            yield {
                **command_fields,
                "seq_no": seq_no,
                "operation": operation,
                **request_fields,
            }


def _get_label_value(export, number, docs, carton, start):
    tracking = carton and carton.tracking_nbr
    for event in carrier.replies(export).get(number, []):
        if event["outcome"] != "ok" or event["created_dttm"] >= start:
            continue
        if event["cancel"]:
            docs, tracking = [], None
            continue
        docs = (
            carrier.upsert_doc_url(docs, event["label_url"])
            if event["label_url"]
            else docs
        )
        tracking = (
            tracking if event["tracking_nbr"] in (None, "0") else event["tracking_nbr"]
        )
    has_active_doc, url = carrier.get_live_url(docs)
    return url if has_active_doc else (tracking or number) if carton else "0"


def print_service_job(export):
    routed_files = export.by_sql("spool_file_routing")
    lines = {row["feed_id"]: row["log_line"] for row in routed_files if row["log_line"]}
    commands = export.by_sql("accepted_commands") + _query_with_feed(
        export, "accepted_commands", lines
    )
    ship_vias = {
        row["tc_lpn_id"]: row["ship_via"] for row in export.by_sql("carton_ship_via")
    }
    labels = group_rows(
        (d for d in export.rows("label_docs") if d.doc_type == "1"), "object_id"
    )
    cartons = {
        carton.tc_lpn_id: carton
        for carton in reversed(list(get_outbound_cartons(export)))
    }
    start_times = carrier.get_command_start_times(export)
    for command in (c for c in commands if c["command_type"] == "Printer"):
        feed_id = command["feed_id"]
        number = command["command_value"]
        start = start_times.get(feed_id, command["command_time"])
        docs = list(map(vars, labels[number]))
        label_value = (
            _get_label_value(export, number, docs, cartons.get(number), start) or "0"
        )
        default_action = (
            "fetch"
            if label_value[:4] == "http"
            else "create" if label_value == number else "get_label"
        )
        default_action = "lookup_error" if label_value == "0" else default_action
        action = _VIA_ACTIONS.get(ship_vias.get(number, "ERRR"), default_action)
        url = label_value if action == "fetch" else None
        is_waiting = False
        if action in ("upgrade", "create", "get_label"):
            url, is_waiting = carrier.get_follow_up_result(
                export, action, number, start
            )
        yield {
            "feed_id": feed_id,
            "channel": "SPOOL" if feed_id in lines else "LINE",
            "carton_number": number,
            "printer": command["printer"],
            "label_action": action,
            "label_url": url,
            "waiting": is_waiting,
            "error_code": (
                0 if url else None if is_waiting else carrier.FAILURE_CODES.get(action)
            ),
        }


def print_file_stream(export):
    files = {row.feed_id: row for row in export.rows("command_feed")}
    routed_files = export.by_sql("spool_file_routing")
    lines = {row["feed_id"]: row["log_line"] for row in routed_files if row["log_line"]}
    decisions = {
        row["feed_id"]: row
        for row in _query_with_feed(export, "print_label_job", lines)
    }
    output_columns = (
        "printer",
        "carton_number",
        "ship_via",
        "label_action",
        "label_url",
        "content",
    )
    for feed_id in (row["feed_id"] for row in routed_files):
        route, fields = "command" if feed_id in decisions else "refused", decisions.get(
            feed_id, {}
        )
        if feed_id not in lines:
            file = files[feed_id]
            route, fields = "passthrough", {
                "printer": file.source_name,
                "content": file.payload,
            }
        yield {
            "feed_id": feed_id,
            "route": route,
            **{column: fields.get(column) for column in output_columns},
        }


def open_command_stream(export):
    steps = {"CreateShipUnit": ["create"], "CancelShipUnit": ["cancel"]}
    steps |= {"UpgradeShipUnit": ["cancel", "create"]}
    label_actions = {
        row["feed_id"]: row["label_action"] for row in export.by_sql("print_label_job")
    }
    start_times = carrier.get_command_start_times(export)
    for command in export.by_sql("accepted_commands"):
        feed_id, command_type, subject = itemgetter(
            "feed_id", "command_type", "command_value"
        )(command)
        command_type = (
            f"{label_actions[feed_id].title()}ShipUnit"
            if feed_id in label_actions
            else command_type
        )
        carton_numbers = (
            subject.split(",") if command_type == "CreateShipUnit" else [subject]
        )
        start, sort_key = start_times[feed_id], itemgetter(
            "created_dttm", "req_resp_id", "seq_no"
        )
        for step_no, operation in enumerate(steps.get(command_type, []), 1):
            responses = (
                carrier.find_next_response(export, number, operation, start)
                for number in carton_numbers
            )
            response = min(filter(None, responses), key=sort_key, default={})
            is_timed_out = start + timedelta(minutes=10) <= DEFAULT_AS_OF
            yield {
                "feed_id": feed_id,
                "step_no": step_no,
                "operation": operation,
                "subject": subject,
                "started_at": start,
                "response_id": response.get("req_resp_id"),
                "step_state": response.get(
                    "outcome", "timed_out" if is_timed_out else "waiting"
                ),
            }
            if response.get("outcome") != "ok":
                break
            start = response["created_dttm"]
