from collections import defaultdict
from datetime import timedelta
from unittest.mock import patch
from xml.etree import ElementTree

import pytest

from loadbay import codes
from loadbay.functions.times import DEFAULT_AS_OF as AS_OF
from loadbay.operators.requests import Namespaces
from loadbay.operators.traffic import worth_keeping
from loadbay.plans.carrier import (
    applying,
    messaging,
    payloads,
    replies,
    ship_units,
    trailers,
)
from loadbay.plans.carrier.messaging import MESSAGE_LOG, OUTBOX
from loadbay.sources.problems import ERRORS, QUARANTINE
from loadbay.sources.schemas import CARTONS, LABEL_DOCS
from tests.expected import compute_expected_rows
from tests.support import documents as doc
from tests.support.feeds import OUTBOUND, commands, message, make_save_flag_rows
from tests.support.results import collect_records, stored, values
from tests.support.stops import stopped_before_committing


def test_requests_are_wrapped_in_envelope_sent_once_and_logged(spark, export, store):
    export.add(
        command_feed=commands("CancelShipUnit|42|0|", "UpgradeShipUnit|A&B|0|"),
        setup_codes=make_save_flag_rows((codes.CANCEL_CONTEXT, "REQUEST", "Y")),
    )
    for _ in range(2):
        ship_units.cancel_ship_unit_job(
            spark, export, store, namespaces=Namespaces("a", "b&", "c")
        )
    sent = values(stored(spark, export, store, OUTBOX), "session_id", "message")
    assert (
        values(stored(spark, export, store, MESSAGE_LOG), "session_id", "message")
        == sent
    )
    calls = [
        ElementTree.fromstring(text).find("{a}Body/{b&}CancelShipUnits")
        for _, text in sent
    ]
    assert [call.findtext(".//{c}CartonNumber") for call in calls] == ["42", "A&B"]
    derived_id, generated_id = (int(call.findtext("{b&}SessionID")) for call in calls)
    assert derived_id == 42 < generated_id


def test_logging_failure_does_not_fail_job_and_log_is_backfilled(
    spark, export, store, monkeypatch
):
    export.add(
        command_feed=commands("ManifestTrailer|SH00000007|0|"),
        setup_codes=make_save_flag_rows((codes.MANIFEST_CONTEXT, "REQUEST", "Y")),
    )
    with monkeypatch.context() as patcher:
        patcher.setattr(messaging, "worth_keeping", lambda *_: 1 / 0)
        trailers.manifest_trailer_job(spark, export, store)
    (text,) = values(stored(spark, export, store, OUTBOX), "message")
    assert ElementTree.fromstring(text).findtext("*/*/{*}TrailerNumber") == "SH00000007"
    trailers.manifest_trailer_job(spark, export, store)
    assert values(stored(spark, export, store, MESSAGE_LOG), "session_id") == [7]


def test_rejected_creates_record_errors_and_unflagged_request_is_not_logged(
    spark, export, store
):
    export.add(
        command_feed=commands(
            *(f"CreateShipUnit|{name}|0|" for name in ("full", "empty", "gone"))
        ),
        cartons=[
            {"lpn_id": 1, "tc_lpn_id": "full", **OUTBOUND},
            {"lpn_id": 2, "tc_lpn_id": "empty", **OUTBOUND},
        ],
        carton_lines=[{"lpn_detail_id": 1, "lpn_id": 1}],
    )
    ship_units.create_ship_unit_job(spark, export, store)
    errors = values(stored(spark, export, store, ERRORS), "subject_id", "reason")
    assert errors == [("2", "empty_carton"), ("3", "unknown_carton")]
    assert values(stored(spark, export, store, OUTBOX), "request_key") == ["1"]
    assert collect_records(stored(spark, export, store, MESSAGE_LOG)) == []


def test_explicit_ship_via_overrides_resolved_value(spark, awkward):
    requests_df = payloads.create_request_with_via(spark, awkward, ship_via="X&1")
    assert {
        ElementTree.fromstring(text).findtext("*/ShipVia")
        for text in values(requests_df, "payload")
    } == {"X&1"}


def test_log_deduplicates_flagged_messages_and_generates_group_ids(
    spark, export, store
):
    create = codes.CREATE_CONTEXT
    cancel = codes.CANCEL_CONTEXT
    export.add(
        setup_codes=make_save_flag_rows(
            (create, "RESPONSE", "Y"),
            (cancel, "RESPONSE", "y"),
            (cancel, "RESPONSE", "Y"),
        ),
        carrier_messages=[
            *[message(1, create, "text")] * 2,
            message(2, create, "", msg_group_id=7),
            message(3, cancel, msg_group_id=900),
            message(4, create, kind="REQUEST"),
        ],
    )
    first_run = values(messaging.message_log_append(spark, export, store))
    export.add(carrier_messages=[message(5, create)])
    log_df = messaging.message_log_append(spark, export, store)
    assert values(log_df)[:2] == first_run
    assert values(log_df, "req_resp_id", "message", "new_group") == [
        (1, "text", True),
        (2, None, False),
        (5, None, True),
    ]
    existing_id, *generated_ids = values(log_df, "msg_group_id")
    assert existing_id == 7 and 900 < generated_ids[0] < generated_ids[1]


def test_generated_session_ids_are_unique_across_runs(spark, export, store):
    def make_request(request_id, session_id=None):
        return message(
            request_id, codes.CREATE_CONTEXT, kind="REQUEST", session_id=session_id
        )

    response = message(800, codes.CREATE_CONTEXT, session_id=900)
    export.add(
        carrier_messages=[
            make_request(1, 5),
            make_request(2, 5),
            make_request(3),
            make_request(3),
            response,
        ]
    )
    first_run = values(messaging.session_id_assign(spark, export, store))
    export.add(carrier_messages=[make_request(4)])
    second_run = values(messaging.session_id_assign(spark, export, store))
    assert second_run[:3] == first_run and first_run[:2] == [
        (1, 5, False, 5),
        (2, 5, False, 5),
    ]
    assert [row[:3] for row in second_run[2:]] == [(3, None, True), (4, None, True)]
    assert 900 < second_run[2][3] < second_run[3][3]


def test_unparseable_responses_are_quarantined_with_raw_text(spark, awkward, store):
    replies.parse_create_response(spark, awkward, store)
    text_by_id = {m.req_resp_id: m.message for m in awkward.rows("carrier_messages")}
    expected_rows = compute_expected_rows("parse_create_response", awkward)
    unparseable_ids = [
        row["req_resp_id"] for row in expected_rows if row["outcome"] == "unreadable"
    ]
    quarantined = values(
        stored(spark, awkward, store, QUARANTINE), "row_id", "raw_text"
    )
    assert quarantined == [(row_id, text_by_id[row_id]) for row_id in unparseable_ids]


def test_create_and_cancel_responses_are_applied_exactly_once(spark, export, store):
    units = [doc.created_unit(n, f"T{n}", f"http://new/{n}") for n in ("A", "B")]
    export.add(
        cartons=[
            {"lpn_id": n, "tc_lpn_id": c, "tracking_nbr": "old", **OUTBOUND}
            for n, c in enumerate("ABC")
        ],
        label_docs=[
            {"doc_id": n, "object_id": "A", "doc_type": doc_type, "doc_url": "old"}
            for n, doc_type in enumerate("113", 1)
        ],
        carrier_messages=[
            message(1, codes.CREATE_CONTEXT, doc.response("CreateShipUnits", *units)),
            message(
                2,
                codes.CANCEL_CONTEXT,
                doc.response("CancelShipUnits", doc.cancelled_unit("A")),
            ),
            message(3, codes.CANCEL_CONTEXT, "GATEWAY ERROR"),
        ],
    )

    def read_state():
        docs_df = stored(spark, export, store, LABEL_DOCS)
        cartons = values(
            stored(spark, export, store, CARTONS), "tc_lpn_id", "tracking_nbr"
        )
        return values(docs_df, "doc_id", "doc_url", "last_updated_dttm"), dict(cartons)

    applying.apply_create_responses(spark, export, store)
    (*existing, inserted), tracking = read_state()
    assert existing == [(1, "old", None), (2, "http://new/A", AS_OF), (3, "old", None)]
    assert inserted[1:] == ("http://new/B", AS_OF)
    assert tracking == {"A": "TA", "B": "TB", "C": "old"}

    applying.apply_cancel_responses(spark, export, store)
    assert collect_records(applying.apply_create_responses(spark, export, store)) == []
    assert read_state() == (
        [(3, "old", None), inserted],
        {"A": None, "B": "TB", "C": "old"},
    )
    assert values(stored(spark, export, store, QUARANTINE), "row_id", "reason") == [
        (3, "error")
    ]


def test_replay_retry_after_partial_commit_leaves_tables_consistent(
    spark, awkward, store
):
    with stopped_before_committing(store, CARTONS.patches):
        applying.label_state_replay(spark, awkward, store)
    applying.label_state_replay(spark, awkward, store)
    urls_by_carton = defaultdict(list)
    labels_df = stored(spark, awkward, store, LABEL_DOCS).where("doc_type = '1'")
    for _, carton_number, url in values(labels_df, "doc_id", "object_id", "doc_url"):
        urls_by_carton[carton_number].append(url)
    tracking = dict(
        values(stored(spark, awkward, store, CARTONS), "lpn_id", "tracking_nbr")
    )
    for carton in compute_expected_rows("label_state_replay", awkward):
        urls = urls_by_carton[carton["tc_lpn_id"]]
        assert tracking[carton["lpn_id"]] == carton["tracking_nbr"]
        assert (len(urls), urls[-1] if urls else None) == (
            carton["doc_count"],
            carton["doc_url"],
        )


def make_create_response(response_id, carton_number, tracking_number, days_ago=0):
    text = doc.response(
        "CreateShipUnits",
        doc.created_unit(carton_number, tracking_number, f"http://{tracking_number}"),
    )
    return message(
        response_id,
        codes.CREATE_CONTEXT,
        text,
        created_dttm=AS_OF - timedelta(days_ago),
    )


def get_labels_and_tracking(spark, export, store):
    urls = values(stored(spark, export, store, LABEL_DOCS), "doc_url")
    return urls, values(stored(spark, export, store, CARTONS), "tracking_nbr")


def test_second_replay_applies_new_responses(spark, export, store):
    export.add(
        cartons=[{"lpn_id": n, "tc_lpn_id": c, **OUTBOUND} for n, c in enumerate("AB")]
    )
    for response_id, carton in enumerate("AB"):
        export.add(
            carrier_messages=[make_create_response(response_id, carton, carton.lower())]
        )
        applying.label_state_replay(spark, export, store)
    assert get_labels_and_tracking(spark, export, store) == (
        ["http://a", "http://b"],
        ["a", "b"],
    )


def test_late_arriving_responses_do_not_overwrite_newer_state(spark, export, store):
    cancel_xml = doc.response("CancelShipUnits", doc.cancelled_unit("A"))
    export.add(cartons=[{"lpn_id": 1, "tc_lpn_id": "A", **OUTBOUND}])
    export.add(carrier_messages=[make_create_response(1, "A", "new")])
    applying.apply_create_responses(spark, export, store)
    export.add(
        carrier_messages=[
            make_create_response(2, "A", "old", days_ago=1),
            message(
                3,
                codes.CANCEL_CONTEXT,
                cancel_xml,
                created_dttm=AS_OF - timedelta(hours=1),
            ),
        ],
        label_responses=[make_create_response(1, "A", "older", days_ago=2)],
    )
    assert values(
        applying.apply_create_responses(spark, export, store), "doc_action"
    ) == ["none"]
    assert values(
        applying.apply_label_responses(spark, export, store), "doc_action"
    ) == ["none"]
    applying.apply_cancel_responses(spark, export, store)
    assert get_labels_and_tracking(spark, export, store) == (["http://new"], ["new"])


def test_label_response_is_applied_once_and_preserves_void_status(spark, export, store):
    export.add(
        label_docs=[{"doc_id": 5, "object_id": "B", "doc_type": "1", "stat_code": 99}],
        label_responses=[
            make_create_response(1, "A", "a"),
            make_create_response(2, "B", "b"),
            message(3, "", "<cut"),
        ],
    )
    applied_df = applying.apply_label_responses(spark, export, store)
    assert values(applied_df, "doc_action", "is_printable") == [
        ("insert", True),
        ("update", False),
    ]
    assert collect_records(applying.apply_label_responses(spark, export, store)) == []
    docs_df = stored(spark, export, store, LABEL_DOCS).selectExpr(
        "doc_id > 5", "stat_code", "doc_url"
    )
    assert values(docs_df) == [(False, 99, "http://b"), (True, 2, "http://a")]
    quarantined = values(stored(spark, export, store, QUARANTINE), "source", "raw_text")
    assert quarantined == [("label_responses", "<cut")]


def test_send_logs_requests_without_scanning_earlier_outbox_files(spark, export, store):
    flags = [
        (context, "REQUEST", "Y")
        for context in (codes.CANCEL_CONTEXT, codes.MANIFEST_CONTEXT)
    ]
    command_rows = commands("CancelShipUnit|42|0|", "ManifestTrailer|SH7|0|")
    export.add(command_feed=command_rows, setup_codes=make_save_flag_rows(*flags))
    ship_units.cancel_ship_unit_job(spark, export, store)
    earlier_files = set(stored(spark, export, store, OUTBOX).inputFiles())
    scanned_files = set()

    def record_input_files(entries_df, setup):
        scanned_files.update(entries_df.inputFiles())
        return worth_keeping(entries_df, setup)

    with patch.object(messaging, "worth_keeping", record_input_files):
        trailers.manifest_trailer_job(spark, export, store)
    assert scanned_files and not scanned_files & earlier_files
    assert (
        len(set(values(stored(spark, export, store, MESSAGE_LOG), "req_resp_id"))) == 2
    )


@pytest.fixture
def trailer(export):
    """Export a trailer of 101 shipped cartons, with manifests for it and an unknown trailer."""
    shipped = {
        **OUTBOUND,
        "tc_shipment_id": "SH1",
        "tc_company_id": 1,
        "lpn_facility_status": 90,
    }
    manifests = [
        doc.response("ManifestTrailer", TrailerNumber=n, TotalErrorCount=0)
        for n in ("SH1", "SH9")
    ]
    return export.add(
        shipments=[{"tc_shipment_id": "SH1", "shipment_id": 1}],
        cartons=[{"lpn_id": n, "tc_lpn_id": f"{n:03}", **shipped} for n in range(101)],
        label_docs=[{"doc_id": 50}],
        command_feed=commands("LoadAndInvoice|SH1|0|", "LoadAndInvoice|SH2|0|"),
        carrier_messages=[
            message(n, codes.MANIFEST_CONTEXT, text) for n, text in enumerate(manifests)
        ],
    )


def test_manifest_reports_are_stored_once_after_failed_commit(spark, trailer, store):
    with stopped_before_committing(store, LABEL_DOCS):
        applying.apply_manifest_responses(spark, trailer, store)
    for _ in range(2):
        applying.apply_manifest_responses(spark, trailer, store)
    existing, inserted = values(
        stored(spark, trailer, store, LABEL_DOCS), "doc_id", "object_id", "created_dttm"
    )
    assert existing[0] == 50 and inserted[1:] == ("SH1", AS_OF)
    assert values(stored(spark, trailer, store, ERRORS), "subject_id", "reason") == [
        ("1", "unknown_shipment")
    ]


def test_trailer_invoice_sends_loads_before_manifest_via_shared_outbox(
    spark, trailer, store
):
    states_df = trailers.trailer_invoice_job(spark, trailer, store, shipments=["SH1"])
    assert values(states_df, "tc_shipment_id", "trailer_state") == [
        ("SH1", "manifested")
    ]
    loads_df = trailers.load_trailer_job(spark, trailer, store)
    assert values(loads_df, "part_num", "carton_count") == [(1, 100), (2, 1)]
    sent = values(
        stored(spark, trailer, store, OUTBOX), "req_resp_id", "message_context"
    )
    assert [context for _, context in sent] == [
        *[codes.LOAD_CONTEXT] * 2,
        codes.MANIFEST_CONTEXT,
    ]
    assert values(stored(spark, trailer, store, LABEL_DOCS), "object_id") == [
        None,
        "SH1",
    ]
    errors = values(stored(spark, trailer, store, ERRORS), "subject_id", "reason")
    assert errors == [("SH1", "unbalanced"), ("SH2", "count_code -8")]


def test_only_changed_load_parts_are_resent(spark, trailer, store):
    trailers.load_trailer_job(spark, trailer, store)
    trailer.add(
        cartons=[
            {**vars(trailer.rows("cartons")[0]), "lpn_id": 101, "tc_lpn_id": "101"}
        ]
    )
    trailers.load_trailer_job(spark, trailer, store)
    sent = values(stored(spark, trailer, store, OUTBOX), "message")
    assert sorted(text.count("<CartonNumber>") for text in sent) == [1, 2, 100]


def test_upgrade_with_cancel_but_no_create_records_error(spark, export, store):
    cancel_xml = doc.response("CancelShipUnits", doc.cancelled_unit("A"))
    export.add(
        command_feed=commands("UpgradeShipUnit|A|0|", "UpgradeShipUnit|B|0|"),
        carrier_messages=[message(1, codes.CANCEL_CONTEXT, cancel_xml)],
    )
    ship_units.upgrade_ship_unit_job(spark, export, store)
    outcomes_df = stored(spark, export, store, ship_units.UPGRADE_OUTCOMES)
    assert values(outcomes_df, "carton_number", "error_code") == [("A", 2), ("B", -1)]
    assert values(stored(spark, export, store, ERRORS), "subject_id") == ["A"]
