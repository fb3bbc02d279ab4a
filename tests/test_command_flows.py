"""End-to-end tests of command processing across multiple runs against one persistent store."""

from loadbay.functions.times import DEFAULT_AS_OF as AS_OF
from loadbay.plans.carrier.messaging import MESSAGE_LOG, OUTBOX
from loadbay.plans.carrier.ship_units import create_ship_unit_job, upgrade_create_job
from loadbay.plans.commands.handlers import COMMAND_RESULTS, queued_command_job
from loadbay.plans.commands.print_service import print_service_job
from loadbay.plans.commands.printers import PRINT_ORDERS, print_outcomes
from loadbay.sources.problems import ERRORS
from loadbay.sources.schemas import LABEL_DOCS
from loadbay.streaming.commands import command_dispatch_stream
from tests.support.dock import (
    DOCK,
    make_cancel_response,
    make_create_response,
    minutes_later,
)
from tests.support.exports import Export
from tests.support.feeds import OUTBOUND, commands
from tests.support.results import collect_records, stored, values
from tests.support.stops import stopped_before_committing


def test_print_file_produces_one_request_and_one_print_order(
    spark, dock, store, sent, tmp_path
):
    (command_row,) = commands("^FX|PPK_Label_2x4|A|^FS\n^XA^XZ")
    dock.add(command_feed=[{**command_row, "channel": "SPOOL", "source_name": "Q1"}])
    columns = ("label_action", "label_url", "waiting", "error_code")
    assert values(print_service_job(spark, dock, store), *columns) == [
        ("create", None, True, None)
    ]
    assert (
        sent() == ["CREATE"]
        and collect_records(stored(spark, dock, store, PRINT_ORDERS)) == []
    )

    dock.add(carrier_messages=[make_create_response(1, "A", minute=1)])
    with stopped_before_committing(store, PRINT_ORDERS):
        print_service_job(spark, dock, store, as_of=minutes_later(2))
    completed_df = print_service_job(spark, dock, store, as_of=minutes_later(2))
    assert values(completed_df, *columns) == [("create", "http://l/A", False, 0)]
    assert values(stored(spark, dock, store, LABEL_DOCS), "doc_url") == ["http://l/A"]

    # The next export no longer contains the response, but its result is persisted in the store.
    reprint = {**command_row, "feed_id": 2, "payload": "20240702_0900 : Printer|A|Q2|"}
    next_day_export = Export(tmp_path / "next_day").add(**DOCK, command_feed=[reprint])
    reprinted_df = print_service_job(spark, next_day_export, store)
    assert values(reprinted_df, *columns) == [("fetch", "http://l/A", False, 0)]
    orders = values(stored(spark, dock, store, PRINT_ORDERS), "printer", "label_url")
    assert sent() == ["CREATE"] and orders == [
        ("Q1", "http://l/A"),
        ("Q2", "http://l/A"),
    ]


def test_print_with_upgrade_sends_create_after_cancel_and_can_time_out(
    spark, dock, store, sent
):
    dock.add(command_feed=commands("Printer|U|Q1|"))
    print_service_job(spark, dock, store)
    assert sent() == ["CANCEL"]
    dock.add(carrier_messages=[make_cancel_response(1, "U")])
    timed_out_df = print_service_job(spark, dock, store, as_of=minutes_later(11))
    assert sent() == ["CANCEL", "CREATE"] and values(
        timed_out_df, "waiting", "error_code"
    ) == [(False, 1)]
    (label,) = values(stored(spark, dock, store, PRINT_ORDERS), "label_text")
    assert "U Print errorCode : 1." in label


def test_print_preview_does_not_time_out_before_ten_minutes(spark, dock):
    dock.add(
        command_feed=commands(
            *(f"20240701_{hhmm} : Printer|A|Q1|" for hhmm in ("0120", "0121"))
        )
    )
    preview_df = print_outcomes(spark, dock)
    assert values(preview_df, "waiting", "error_code") == [(False, 4), (True, None)]


def test_upgrade_sends_create_only_after_confirmed_cancel(spark, dock, store, sent):
    dock.add(
        command_feed=commands(*(f"UpgradeShipUnit|{carton}|0|" for carton in "ABX"))
    )
    assert set(values(upgrade_create_job(spark, dock, store), "upgrade_state")) == {
        "unconfirmed"
    }
    responses = [
        make_cancel_response(1, "A"),
        make_cancel_response(2, "B", refused=True),
        make_cancel_response(3, "X"),
    ]
    dock.add(carrier_messages=responses)
    for _ in range(2):
        states = values(
            upgrade_create_job(spark, dock, store), "carton_number", "upgrade_state"
        )
        assert states == [("A", "sent"), ("B", "refused"), ("X", "rejected")]
    assert sent() == ["CREATE"] and stored(spark, dock, store, MESSAGE_LOG).count() == 1
    assert values(stored(spark, dock, store, ERRORS), "subject_id") == ["X"]


def test_sweep_commands_are_written_to_outbox_once_after_failed_commit(
    spark, export, store, sent
):
    shipment_keys = {"tc_shipment_id": "SH1", "shipment_id": 1}
    invoiced = {
        "shipment_status": 81,
        "invoice_date": AS_OF,
        "carrier": "ITGL",
        "ship_via": "IUEG",
    }
    shipped = {
        "lpn_facility_status": 90,
        "tc_company_id": 1,
        **OUTBOUND,
        **shipment_keys,
    }
    export.add(
        shipments=[shipment_keys],
        shipment_history=[shipment_keys | invoiced],
        cartons=[{"lpn_id": 1, "tc_lpn_id": "A", **shipped}],
    )
    with stopped_before_committing(store, COMMAND_RESULTS):
        queued_command_job(spark, export, store)
    resumed_df = queued_command_job(spark, export, store, only_stored=True)
    assert values(resumed_df, "seq_no", "operation") == [(1, "load"), (2, "manifest")]
    assert collect_records(queued_command_job(spark, export, store)) == []
    assert sent() == ["LOAD", "MANIFEST"]


def test_dispatched_commands_are_executed_or_rejected(spark, dock, store, sent):
    lines = [
        "Printer|A|Q1|",
        "CreateShipUnit|B|0|",
        "CreateShipUnit|X|0|",
        "GetShipUnitLabel|A|0|",
    ]
    dock.add(command_feed=commands(*lines, "LoadShipUnits|SH9|0|"))
    command_dispatch_stream(spark, dock, store)
    queued_command_job(spark, dock, store, only_stored=True)
    create_ship_unit_job(spark, dock, store)
    assert sent() == ["CREATE", "CREATE"]
    results_df = stored(spark, dock, store, COMMAND_RESULTS)
    assert values(results_df, "command_key", "state", "reason") == [
        ("1", "done", None),
        ("2", "done", None),
        ("3", "rejected", "unknown_carton"),
        ("4", "rejected", "untracked"),
        ("5", "rejected", "count_code -8"),
    ]


def test_caller_can_override_ship_via_session_id_and_delimiter(spark, dock, store):
    dock.add(command_feed=commands("CreateShipUnit|A|0|", "CreateShipUnit|A.B.|0|"))
    command_dispatch_stream(spark, dock, store)
    options = {"ship_via": "UCEX", "session_id": 77, "delimiter": "."}
    requests_df = queued_command_job(spark, dock, store, only_stored=True, **options)
    (_, single_xml), (_, batch_xml) = values(requests_df, "command_key", "payload")
    assert (
        "<INTERNATIONAL_SHIP_UNIT>" in single_xml
        and "<ShipVia>UCEX</ShipVia>" in single_xml
    )
    assert batch_xml.count("<ShipVia>UCEX</ShipVia>") == 2
    assert values(stored(spark, dock, store, OUTBOX), "session_id") == [77, 77]
