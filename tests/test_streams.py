"""Check that streaming output is unaffected by batch boundaries, replayed input and restarts."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

import pytest

from loadbay.catalog import jobs
from loadbay.codes import CANCEL_CONTEXT
from loadbay.plans.history.maintenance import EXPORT_EVENTS
from loadbay.plans.pending import PENDING_COMMANDS
from loadbay.sources.problems import QUARANTINE
from loadbay.sources.schemas import SHIPMENT_HISTORY
from loadbay.sources.warehouse import FILES_PER_BATCH
from loadbay.streaming import carrier, commands, print_files, quiet_shipments, shipments
from tests.expected import compute_expected_rows
from tests.support.awkward import generate_edge_case_tables
from tests.support.cases import run_selected_cases
from tests.support.documents import cancelled_unit, response
from tests.support.exports import Export
from tests.support.results import assert_same_rows, collect_records, stored, values
from tests.support.stops import stopped_before_committing

# Stream name -> (source table, last table written in each micro-batch).
STREAMS = {
    "asn_verify_stream": ("asn_messages", shipments.NOTICE_TOTALS),
    "command_dedup_stream": ("command_feed", commands.UNIQUE_COMMANDS),
    "command_dispatch_stream": ("command_feed", commands.COMMAND_QUEUES),
    "command_rate_stream": ("command_feed", commands.COMMAND_RATES),
    "history_state_stream": ("shipments", SHIPMENT_HISTORY),
    "invoice_sweep_stream": ("shipment_history", PENDING_COMMANDS),
    "label_state_stream": ("carrier_messages", carrier.CARTON_STANDINGS),
    "print_file_stream": ("command_feed", print_files.HEADED_FILES),
    "printer_load_stream": ("command_feed", commands.PRINTER_LOAD),
    "printer_sessions_stream": ("command_feed", commands.PRINTER_SESSIONS),
    "quiet_shipment_stream": ("dock_scans", quiet_shipments.DUE_REFRESHES),
    "request_response_join_stream": ("carrier_messages", carrier.UNANSWERED_REQUESTS),
    "trailer_activity_stream": ("dock_scans", shipments.DOCK_BOARD),
}

# Stream name -> (side output table, reference job, predicate selecting that job's expected rows).
SIDE_TABLES = {
    "asn_verify_stream": (
        QUARANTINE,
        "asn_message_totals",
        lambda row: row["status"] != "ok",
    ),
    "command_dispatch_stream": (
        QUARANTINE,
        "command_log_ingest",
        lambda row: row["status"] != "ok",
    ),
    "history_state_stream": (EXPORT_EVENTS, "history_export_events", bool),
    "invoice_sweep_stream": (PENDING_COMMANDS, "invoice_sweep_stream", bool),
    "request_response_join_stream": (
        carrier.UNANSWERED_REQUESTS,
        "request_response_join_stream",
        lambda row: row["timed_out"],
    ),
}


def run_interrupted_stream(spark, base_dir, name):
    """Run a stream on its input in two halves, interrupting the second mid-batch and restarting."""
    source_table, last_output_table = STREAMS[name]
    tables = generate_edge_case_tables(seed=11)
    source_rows = tables.pop(source_table)
    export = Export(base_dir / "export").add(
        **tables, **{source_table: source_rows[::2]}
    )
    stream = jobs()[name]
    store = str(base_dir / "store")
    stream(spark, export, store)
    export.add(**{source_table: source_rows[1::2]})
    with stopped_before_committing(store, last_output_table):
        stream(spark, export, store)
    return export, store, collect_records(stream(spark, export, store))


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    return run_selected_cases(
        request,
        test_cuts_and_a_stop_change_nothing,
        lambda name: run_interrupted_stream(spark, base_dir / name, name),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_cuts_and_a_stop_change_nothing(spark, request, interrupted_runs, name):
    export, store, actual = interrupted_runs[request.node].result()
    expected = compute_expected_rows(name, export)
    if name == "command_dedup_stream":
        actual, expected = (
            [{**row, "feed_id": 0} for row in rows] for rows in (actual, expected)
        )
    assert_same_rows(actual, expected)
    if name in SIDE_TABLES:
        table, job, predicate = SIDE_TABLES[name]
        assert stored(spark, export, store, table).count() == sum(
            map(predicate, compute_expected_rows(job, export))
        )


def prints(*timestamps):
    metadata = {"channel": "LINE", "received_dttm": datetime(2024, 7, 1)}
    return [
        {
            "feed_id": int(ts.replace("_", "")),
            "payload": f"{ts} : Printer|7|Q1|",
            **metadata,
        }
        for ts in timestamps
    ]


def test_late_print_event_merges_two_sessions(spark, export, store):
    export.add(command_feed=prints("20240601_0900", "20240601_0910", "20240601_0916"))
    assert values(commands.printer_sessions_stream(spark, export, store), "prints") == [
        1,
        1,
        1,
    ]
    export.add(command_feed=prints("20240601_0905"))
    assert values(commands.printer_sessions_stream(spark, export, store), "prints") == [
        1,
        3,
    ]


def test_late_and_duplicate_commands_are_counted_once(spark, export, store):
    export.add(command_feed=prints("20240610_0900"))
    commands.command_rate_stream(spark, export, store)
    export.add(command_feed=prints("20190601_0900", "20240610_0900"))
    rates_df = commands.command_rate_stream(spark, export, store)
    assert [
        (start.year, n) for start, n in values(rates_df, "window_start", "commands")
    ] == [
        (2019, 1),
        (2024, 1),
    ]


@contextmanager
def running_on(spark, stream, export, store):
    """Run a stream in the background and yield a function that polls for a minimum row count."""

    def wait_for_rows(table, min_rows):
        deadline = time.monotonic() + 180
        while (
            len(rows := collect_records(stored(spark, export, store, table))) < min_rows
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)
        return rows

    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(stream, spark, export, store, every="200 milliseconds")
        try:
            yield wait_for_rows
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_dispatcher_runs_until_stopped(spark, export, store):
    with running_on(
        spark, commands.command_dispatch_stream, export, store
    ) as wait_for_rows:
        for count, timestamp in enumerate(["20240601_0900", "20240601_0901"], 1):
            export.add(command_feed=prints(timestamp))
            assert len(wait_for_rows(commands.COMMAND_QUEUES, count)) == count


def test_history_stream_clock_advances_while_running(spark, export, store, monkeypatch):
    monkeypatch.setattr(shipments, "monotonic", itertools.count(step=3600).__next__)
    export.add(shipments=[{"tc_shipment_id": "S1", "shipment_id": 1}])
    with running_on(
        spark, shipments.history_state_stream, export, store
    ) as wait_for_rows:
        (row,) = wait_for_rows(SHIPMENT_HISTORY, 1)
    assert row["last_updated_dttm"] == datetime(2024, 7, 1, 2, 30)


def test_backlog_is_processed_in_micro_batches(spark, export, store, configure):
    configure(FILES_PER_BATCH, 1)
    for timestamp in ("20240601_0900", "20240601_0901", "20240601_0900"):
        export.add(command_feed=prints(timestamp))
    queued_df = commands.command_dispatch_stream(spark, export, store)
    assert queued_df.count() == len(queued_df.inputFiles()) == 2


def test_dispatcher_streams_from_text_logs(spark, export, store, tmp_path):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    for filename in ("monday.log", "tuesday.log"):
        (logs_dir / filename).write_text("Printer|7|Q1|\nPrinter|7|Q1|\nnoise\n")
        queued_df = commands.command_dispatch_stream(
            spark, export, store, logs_dir=str(logs_dir)
        )
    assert values(queued_df, "command_value", "is_known") == [("7", False)] * 4


def test_malformed_response_is_quarantined_without_failing_stream(spark, export, store):
    metadata = {"message_context": CANCEL_CONTEXT, "msg_type": "RESPONSE"}
    payloads = ["Service resting", response("CancelShipUnits", cancelled_unit("A"))]
    export.add(
        carrier_messages=[
            {
                "req_resp_id": n,
                "message": payload,
                "created_dttm": datetime(2024, 6, 1),
                **metadata,
            }
            for n, payload in enumerate(payloads)
        ]
    )
    assert values(carrier.label_state_stream(spark, export, store), "label_state") == [
        "cancelled"
    ]
    assert values(stored(spark, export, store, QUARANTINE), "raw_text") == [
        "Service resting"
    ]


def test_stream_preserves_session_config(spark, export):
    original_conf = spark.conf.getAll
    commands.command_rate_stream(spark, export)
    assert spark.conf.getAll == original_conf
