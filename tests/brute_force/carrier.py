"""Reference implementations that apply carrier responses one at a time, in order."""

from datetime import timedelta
from functools import cache
from operator import itemgetter
from types import SimpleNamespace

from loadbay.functions.times import DEFAULT_AS_OF
from tests.brute_force import responses
from tests.brute_force.cartons import group_rows, get_outbound_cartons
from tests.brute_force.history import SHIPMENT, compute_expected_load

_EVENT_SORT_KEY = itemgetter("created_dttm", "req_resp_id", "seq_no")
_STEP_TIMEOUT = timedelta(minutes=10)

FAILURE_CODES = {"upgrade": 1, "lookup_error": 2, "create": 4, "get_label": 5}


class _LabelResponseAdapter:
    def __init__(self, export):
        self._export = export

    def rows(self, _):
        metadata = {"message_context": "CREATE SHIP UNITS", "msg_type": "RESPONSE"}
        return [
            SimpleNamespace(**vars(r), **metadata)
            for r in self._export.rows("label_responses")
        ]


@cache
def replies(export):
    """Return ordered create, cancel and get-label responses by carton number, including failures."""
    responses_by_kind = {
        "create": responses.parse_create_response(export),
        "cancel": responses.parse_cancel_response(export),
        "get_label": responses.parse_create_response(_LabelResponseAdapter(export)),
    }
    rows = [
        {"seq_no": 1, **row, "kind": kind, "cancel": kind == "cancel"}
        for kind, parsed_rows in responses_by_kind.items()
        for row in parsed_rows
    ]
    rows.sort(
        key=lambda row: (
            row["created_dttm"],
            row["kind"] == "get_label",
            *_EVENT_SORT_KEY(row),
        )
    )
    return group_rows(rows, "carton_number")


def _group_events_by_carton(export, kinds=("create", "cancel")):
    carton_responses = (
        response
        for number, group in replies(export).items()
        if number
        for response in group
    )
    successful_responses = (
        r for r in carton_responses if r["outcome"] == "ok" and r["kind"] in kinds
    )
    return group_rows(successful_responses, "carton_number")


def _group_labels_by_carton(export):
    return group_rows(
        (d for d in export.rows("label_docs") if d.doc_type == "1"), "object_id"
    )


def _replay_events(events, tracking=None, urls=()):
    for event in events:
        if event["cancel"]:
            tracking, urls = None, []
            continue
        if event["label_url"]:
            urls = [*urls[:-1], event["label_url"]]
        if event["tracking_nbr"] not in (None, "0"):
            tracking = event["tracking_nbr"]
    return tracking, urls


def apply_create_responses(export, kind="create"):
    labels = _group_labels_by_carton(export)
    cartons = group_rows(get_outbound_cartons(export), "tc_lpn_id")
    for number, events in _group_events_by_carton(export, [kind]).items():
        tracking, _ = _replay_events(events)
        document = dict.fromkeys(
            ("doc_id", "ship_via", "doc_url", "print_count", "stat_code")
        )
        action = "none"
        for event in filter(itemgetter("label_url"), events):
            base_doc = (
                vars(labels[number][-1])
                if labels[number]
                else {"print_count": 1, "stat_code": 2}
            )
            document = {column: base_doc.get(column) for column in document}
            document.update(ship_via=event["ship_via"], doc_url=event["label_url"])
            action = "update" if labels[number] else "insert"
        yield {
            **document,
            "carton_number": number,
            "doc_action": action,
            "tracking_nbr": tracking,
            "cartons_updated": len(cartons[number]) if tracking else 0,
        }


def get_live_url(docs):
    """Return whether any of a carton's documents is active, and the last active one's URL."""
    active_docs = [
        doc for doc in docs if doc["stat_code"] is not None and doc["stat_code"] < 99
    ]
    return bool(active_docs), active_docs[-1]["doc_url"] if active_docs else None


def upsert_doc_url(docs, url):
    """Return a carton's documents with `url` set on the last, inserting one if there are none."""
    return [*docs[:-1], {**(docs[-1] if docs else {"stat_code": 2}), "doc_url": url}]


def apply_label_responses(export):
    labels = _group_labels_by_carton(export)
    for row in apply_create_responses(export, "get_label"):
        docs_before = [vars(doc) for doc in labels[row["carton_number"]]]
        docs_after = (
            upsert_doc_url(docs_before, row["doc_url"])
            if row["doc_url"]
            else docs_before
        )
        was_printable, is_printable = (
            (get_live_url(docs)[1] or "").startswith("http")
            for docs in (docs_before, docs_after)
        )
        del row["print_count"], row["stat_code"]
        yield {**row, "was_printable": was_printable, "is_printable": is_printable}


def apply_cancel_responses(export):
    labels = _group_labels_by_carton(export)
    cartons = group_rows(get_outbound_cartons(export), "tc_lpn_id")
    for number, events in _group_events_by_carton(export, ["cancel"]).items():
        yield {
            "carton_number": number,
            "responses": len(events),
            "docs_deleted": len(labels[number]),
            "cartons_cleared": sum(c.tracking_nbr is not None for c in cartons[number]),
        }


def label_state_replay(export):
    labels = _group_labels_by_carton(export)
    events = _group_events_by_carton(export)
    for carton in get_outbound_cartons(export):
        number = carton.tc_lpn_id
        existing_urls = [doc.doc_url for doc in labels[number]]
        tracking, urls = _replay_events(
            events[number], carton.tracking_nbr, existing_urls
        )
        yield {
            "lpn_id": carton.lpn_id,
            "tc_lpn_id": number,
            "event_count": len(events[number]),
            "tracking_nbr": tracking,
            "doc_count": len(urls),
            "doc_url": urls[-1] if urls else None,
        }


def label_state_stream(export):
    for number, events in _group_events_by_carton(export).items():
        tracking, urls = _replay_events(events)
        cancel_count = sum(event["cancel"] for event in events)
        yield {
            "carton_number": number,
            "label_state": "cancelled" if events[-1]["cancel"] else "active",
            "changed_at": events[-1]["created_dttm"],
            "creates": len(events) - cancel_count,
            "cancels": cancel_count,
            "tracking_nbr": tracking,
            "label_url": urls[-1] if urls else None,
        }


def apply_manifest_responses(export):
    ship_vias = {
        s.tc_shipment_id: s.assigned_ship_via for s in export.rows("shipments")
    }
    for report in responses.parse_manifest_response(export):
        if report["outcome"] == "ok" and report[SHIPMENT] in ship_vias:
            yield {
                "req_resp_id": report["req_resp_id"],
                "seq_no": report["seq_no"],
                "object_id": report[SHIPMENT],
                "ship_via": ship_vias[report[SHIPMENT]],
                "doc_type": "3",
                "doc_url": report["report_url"],
                "print_count": 0,
                "stat_code": 0,
            }


def _get_accepted_commands(export, *command_types):
    return [
        c
        for c in export.by_sql("accepted_commands")
        if c["command_type"] in command_types
    ]


def load_reconciliation(export, command_types=("LoadShipUnits", "LoadAndInvoice")):
    load_responses = group_rows(responses.parse_load_response(export), SHIPMENT)
    for shipment_id in {
        command["command_value"]
        for command in _get_accepted_commands(export, *command_types)
    }:
        expected, parts = compute_expected_load(export, shipment_id)
        result_codes = [
            response["result_code"]
            for response in load_responses[shipment_id]
            if expected > 0
        ]
        loaded = expected if -547 in result_codes else sum(result_codes)
        yield {
            SHIPMENT: shipment_id,
            "expected": expected,
            "parts": parts,
            "loaded": loaded,
            "already_loaded": -547 in result_codes,
            "balanced": loaded == expected,
        }


def trailer_invoice_job(export):
    manifests = group_rows(
        sorted(responses.parse_manifest_response(export), key=_EVENT_SORT_KEY), SHIPMENT
    )
    new_reports = group_rows(apply_manifest_responses(export), "object_id")
    reported_ids = {
        d.object_id for d in export.rows("label_docs") if d.doc_type == "3"
    } | set(new_reports)
    for load in load_reconciliation(export, ["LoadAndInvoice"]):
        manifest_responses = manifests[load[SHIPMENT]]
        unreported_state = (
            "failed"
            if any(r["outcome"] == "error" for r in manifest_responses)
            else "waiting"
        )
        yield {
            **{
                column: load[column]
                for column in (SHIPMENT, "expected", "loaded", "balanced")
            },
            "manifest_code": (
                manifest_responses[-1]["result_code"] if manifest_responses else None
            ),
            "new_reports": len(new_reports[load[SHIPMENT]]),
            "trailer_state": (
                "manifested" if load[SHIPMENT] in reported_ids else unreported_state
            ),
        }


def find_next_response(export, number, kind, start):
    for response in replies(export).get(number, []):
        if response["kind"] == kind and start <= response["created_dttm"]:
            return (
                response if response["created_dttm"] <= start + _STEP_TIMEOUT else None
            )
    return None


def _extract_new_label(response):
    has_valid_label = (
        response
        and response["outcome"] == "ok"
        and (response["label_url"] or "")[:4] == "http"
    )
    return (
        (response["label_url"], response["tracking_nbr"])
        if has_valid_label
        else (None, None)
    )


def _simulate_upgrade(export, number, start):
    cancel_response = find_next_response(export, number, "cancel", start)
    if not cancel_response or cancel_response["outcome"] == "error":
        return (1 if cancel_response else -1), None, None
    url, tracking = _extract_new_label(
        find_next_response(export, number, "create", cancel_response["created_dttm"])
    )
    return (0 if url else 2), url, tracking


def get_follow_up_result(export, action, number, start):
    """Return the label URL from a print command's follow-up, and whether it is still pending."""
    for kind in ("cancel", "create") if action == "upgrade" else (action,):
        response = find_next_response(export, number, kind, start)
        if response is None or response["outcome"] == "error":
            return None, response is None and start + _STEP_TIMEOUT > DEFAULT_AS_OF
        start = response["created_dttm"]
    return _extract_new_label(response)[0], False


def get_command_start_times(export):
    received_times = {
        row.feed_id: row.received_dttm for row in export.rows("command_feed")
    }
    commands = export.by_sql("accepted_commands")
    return {
        c["feed_id"]: c["command_time"] or received_times[c["feed_id"]]
        for c in commands
    }


def upgrade_ship_unit_job(export):
    start_times = get_command_start_times(export)
    for command in _get_accepted_commands(export, "UpgradeShipUnit"):
        error_code, url, tracking = _simulate_upgrade(
            export, command["command_value"], start_times[command["feed_id"]]
        )
        yield {
            "feed_id": command["feed_id"],
            "carton_number": command["command_value"],
            "error_code": error_code,
            "label_url": url,
            "tracking_nbr": tracking,
        }


def print_outcomes(export):
    start_times = get_command_start_times(export)
    text_by_lpn_id = {
        row["lpn_id"]: row["label_text"] for row in export.by_sql("carton_label_text")
    }
    cartons = [
        c for c in reversed(export.rows("cartons")) if c.lpn_id in text_by_lpn_id
    ]
    text_by_number = {c.tc_lpn_id: text_by_lpn_id[c.lpn_id] for c in cartons}
    error_messages = {
        row["ship_via"]: row["error_text"] for row in export.by_sql("error_label_text")
    }
    for row in export.by_sql("print_label_job"):
        number = row["carton_number"]
        action = row["label_action"]
        ship_via = row["ship_via"]
        url, is_waiting = row["label_url"], False
        if action in ("upgrade", "create", "get_label"):
            url, is_waiting = get_follow_up_result(
                export, action, number, start_times[row["feed_id"]]
            )
        error_code = FAILURE_CODES.get(action)
        message = error_messages.get(
            ship_via, f"Ship via returned as {ship_via}, contact WMS Support"
        )
        if error_code:
            message = f"{number} Print errorCode : {error_code}. Contact WMS Support"
        label_text = (
            f"^XA^CF0,60,90^FO100,100^FB600,8,1,^FD{message}^FS"
            f"^FO0020,0820^GB778,003,3,B^FS{text_by_number.get(number, '')}^XZ"
        )
        error_code, label_text = (
            (None, None) if url or is_waiting else (error_code, label_text)
        )
        yield {
            **row,
            "label_url": url,
            "error_code": error_code,
            "label_text": label_text,
            "waiting": is_waiting,
        }
