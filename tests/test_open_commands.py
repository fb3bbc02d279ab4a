"""Test that commands stay open until the carrier responds, with one create per confirmed cancel."""

import os

import pytest

from loadbay import codes
from loadbay.functions.times import DEFAULT_AS_OF as AS_OF
from loadbay.plans.carrier.messaging import MESSAGE_LOG, OUTBOX
from loadbay.plans.carrier.ship_units import OPEN_UPGRADES, upgrade_create_job
from loadbay.plans.cartons.routing import ltl_cancel_sweep
from loadbay.plans.commands.handlers import queued_command_job
from loadbay.plans.commands.printers import print_label_job
from loadbay.plans.pending import COMMAND_QUEUES, COMMAND_RESULTS, PENDING_COMMANDS
from loadbay.sources.problems import ERRORS
from loadbay.streaming.commands import command_dispatch_stream
from loadbay.streaming.open_commands import (
    FOLLOWED_COMMANDS,
    SEEN_ANSWERS,
    UNLABELLED_UPGRADES,
    open_command_stream,
)
from tests.expected import compute_expected_rows
from tests.support.awkward import generate_edge_case_tables
from tests.support.dock import make_cancel_response, make_create_response, minutes_later
from tests.support.feeds import commands, make_save_flag_rows
from tests.support.results import assert_same_rows, collect_records, stored, values
from tests.support.stops import corrupt_files, stopped_before_committing

STEP_COLUMNS = ("subject", "step_no", "step_state")


@pytest.fixture
def queued_upgrades(spark, dock, store, tmp_path):
    """Queue upgrades for U from a print command, and for A (an hour ago) and B from a text log."""
    (tmp_path / "logs").mkdir()
    lines = (
        "20240701_0030 : UpgradeShipUnit|A|0|\n20240701_0130 : UpgradeShipUnit|B|0|\n"
    )
    (tmp_path / "logs/dock.log").write_text(lines)
    command_dispatch_stream(spark, dock, store, logs_dir=str(tmp_path / "logs"))
    print_label_job(spark, dock.add(command_feed=commands("Printer|U|Q1|")), store)


def add_cancel_responses(dock):
    responses = [
        make_cancel_response(1, "U"),
        make_cancel_response(2, "A"),
        make_cancel_response(3, "B", refused=True),
    ]
    dock.add(carrier_messages=responses)


def get_created_cartons(spark, dock, store):
    outbox = stored(spark, dock, store, OUTBOX)
    requests = outbox.where(f"message_context = '{codes.CREATE_CONTEXT}'")
    return values(
        requests.selectExpr("regexp_extract(message, '<CartonNumber>(.*?)<') AS number")
    )


def test_queued_upgrades_stay_open_and_idle_run_skips_completed_commands(
    spark, dock, store, sent, queued_upgrades
):
    def read_results():
        return values(stored(spark, dock, store, COMMAND_RESULTS), "state", "reason")

    queued_command_job(spark, dock, store, only_stored=True)
    assert sent() == ["CANCEL"] * 3 and read_results() == [("open", None)] * 3
    add_cancel_responses(dock)
    with stopped_before_committing(store, OPEN_UPGRADES):
        upgrade_create_job(spark, dock, store)
    queued_command_job(spark, dock, store, only_stored=True)
    assert get_created_cartons(spark, dock, store) == ["A", "U"]
    assert read_results() == [
        ("done", None),
        ("done", None),
        ("rejected", "cancel_refused"),
    ]

    for table in (COMMAND_QUEUES, PENDING_COMMANDS, COMMAND_RESULTS, OUTBOX):
        corrupt_files(f"{store}/{table.name}")
    assert (
        collect_records(queued_command_job(spark, dock, store, only_stored=True)) == []
    )


def test_stream_consumes_dispatcher_print_and_sweep_queues(
    spark, dock, store, sent, queued_upgrades
):
    steps = open_command_stream(spark, dock, store)
    assert values(steps, *STEP_COLUMNS) == [
        ("A", 1, "timed_out"),
        ("B", 1, "waiting"),
        ("U", 1, "waiting"),
    ]
    dock.add(cartons=[{"lpn_id": 9, "tc_lpn_id": "F", "tracking_nbr": "T9"}])
    ltl_cancel_sweep(spark, dock, store, also=["F"])
    open_command_stream(spark, dock, store)
    assert sent() == ["CANCEL"] * 4
    assert values(stored(spark, dock, store, FOLLOWED_COMMANDS), "command_value") == [
        *"ABFU"
    ]
    add_cancel_responses(dock)
    open_command_stream(spark, dock, store, as_of=minutes_later(2))
    assert get_created_cartons(spark, dock, store) == ["A", "U"]


def test_carton_is_flagged_on_create_timeout_and_cleared_by_late_label(
    spark, dock, store, sent
):
    dock.add(command_feed=commands("UpgradeShipUnit|A|0|"))
    dock.add(carrier_messages=[make_cancel_response(1, "A")])
    for minute, state, error_ids in (10, "waiting", []), (11, "timed_out", ["A"]):
        steps = open_command_stream(spark, dock, store, as_of=minutes_later(minute))
        assert values(steps, *STEP_COLUMNS) == [("A", 1, "ok"), ("A", 2, state)]
        assert values(stored(spark, dock, store, ERRORS), "subject_id") == error_ids
    dock.add(carrier_messages=[make_create_response(2, "A", minute=11)])
    steps = open_command_stream(spark, dock, store, as_of=minutes_later(600))
    assert values(steps, "response_id", "step_state") == [(1, "ok"), (2, "ok")]
    assert sent() == ["CANCEL", "CREATE"]
    assert collect_records(stored(spark, dock, store, UNLABELLED_UPGRADES)) == []

    for table in (FOLLOWED_COMMANDS, SEEN_ANSWERS, COMMAND_RESULTS, OUTBOX):
        corrupt_files(f"{store}/{table.name}")
    open_command_stream(spark, dock, store, as_of=minutes_later(700))


def test_batch_splits_and_restart_preserve_steps_without_duplicate_requests(
    spark, export, store
):
    tables = generate_edge_case_tables(seed=11)
    stream_tables = {
        name: tables.pop(name) for name in ("command_feed", "carrier_messages")
    }
    export.add(**tables, **{name: rows[::2] for name, rows in stream_tables.items()})
    open_command_stream(spark, export, store, as_of=AS_OF)
    export.add(**{name: rows[1::2] for name, rows in stream_tables.items()})
    with stopped_before_committing(store, FOLLOWED_COMMANDS):
        open_command_stream(spark, export, store)
    expected = compute_expected_rows("open_command_stream", export)
    assert_same_rows(open_command_stream(spark, export, store), expected)

    outbox = values(
        stored(spark, export, store, OUTBOX), "request_key", "message_context"
    )
    requests = [(int(key), context.split()[0].lower()) for key, context in outbox]
    rejected_df = stored(spark, export, store, COMMAND_RESULTS).where(
        "reason != 'cancel_refused'"
    )
    requests += [(int(key), "create") for key in values(rejected_df, "command_key")]
    assert sorted(requests) == sorted(
        (step["feed_id"], step["operation"]) for step in expected
    )


def test_queue_and_log_compaction_preserves_each_row_once(
    spark, export, store, monkeypatch
):
    monkeypatch.setattr("loadbay.sources.stored.COMMITS_PER_BUNDLE", 2)
    cartons = [
        {"lpn_id": n, "tc_lpn_id": str(n), "tracking_nbr": "T"} for n in range(2)
    ]
    export.add(
        cartons=cartons,
        setup_codes=make_save_flag_rows((codes.CANCEL_CONTEXT, "REQUEST", "Y")),
    )
    for carton_number in "01":
        ltl_cancel_sweep(spark, export, store, also=[carton_number])
        processed_df = queued_command_job(spark, export, store, only_stored=True)
        assert values(processed_df, "subject") == [carton_number]
    for table in (PENDING_COMMANDS, COMMAND_RESULTS, OUTBOX, MESSAGE_LOG):
        df = stored(spark, export, store, table)
        assert df.count() == 2 and len(set(map(os.path.dirname, df.inputFiles()))) == 1
