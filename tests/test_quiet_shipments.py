"""Timers report each inactivity period once, across restarts, and account for late scans."""

from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadbay.functions.times import DEFAULT_AS_OF as START
from loadbay.sources.scratch import CHECKPOINT_DIR
from loadbay.streaming.quiet_shipments import (
    DUE_REFRESHES,
    REFRESH_EVENTS,
    SIGNALS,
    _clone_session_with_state_store,
    quiet_shipment_stream,
)
from loadbay.streaming.quiet_spells import merge_spans
from tests.support.exports import Export
from tests.support.results import stored, values
from tests.support.stops import stopped_before_committing


def hour(offset):
    return None if offset is None else START + timedelta(hours=offset)


def make_open_shipment_tables(**update_hours):
    shipments = [
        {"tc_shipment_id": s, "shipment_id": 1, "shipment_status": 60}
        for s in update_hours
    ]
    return {
        "shipments": [row | {"created_dttm": hour(-100)} for row in shipments],
        "shipment_history": [
            row | {"last_updated_dttm": hour(h)}
            for row, h in zip(shipments, update_hours.values())
        ],
    }


def scans(shipment_id, *hours):
    base_scan = {"tran_type": "800", "whse": "ADC", "ref_field_1": shipment_id}
    return [
        {"scan_id": n, "mod_date_time": hour(h), **base_scan}
        for n, h in enumerate(hours)
    ]


@pytest.fixture
def spells(spark, store, configure):
    """Return a function that runs the stream up to `as_of` and lists the inactivity periods.

    Each period is (shipment ID, start hour, end hour). Withdrawn periods are excluded.
    """
    configure("spark.sql.shuffle.partitions", 2)

    def run_stream(export, as_of):
        due_df = quiet_shipment_stream(spark, export, store, as_of=as_of)
        rows = values(due_df, "tc_shipment_id", "quiet_since", "resumed_at")
        return [
            (s, *(t and (t - START) / timedelta(hours=1) for t in times))
            for s, *times in rows
        ]

    return run_stream


def test_inactivity_is_reported_once_when_due_across_restarts(
    spark, export, store, spells
):
    original_conf = spark.conf.getAll
    export.add(**make_open_shipment_tables(S1=0))
    assert spells(export, hour(4)) == []
    just_after_due = hour(4) + timedelta(milliseconds=1)
    with stopped_before_committing(store, DUE_REFRESHES):
        spells(export, just_after_due)
    assert (
        spells(export, just_after_due) == spells(export, hour(50)) == [("S1", 0, None)]
    )
    events_df = stored(spark, export, store, REFRESH_EVENTS)
    assert values(events_df, "event", "due_at", "reported_at") == [
        ("due", hour(4), just_after_due)
    ]
    assert spark.conf.getAll == original_conf


def test_late_scans_withdraw_periods_and_future_scans_are_deferred(
    spark, export, store, spells
):
    export.add(**make_open_shipment_tables(S1=0), dock_scans=scans("S1", 12, 1000))
    assert spells(export, hour(500)) == [("S1", 0, 12), ("S1", 12, None)]
    export.add(dock_scans=scans("S1", 4, 4, *(4 + n / 1000 for n in range(2000))))
    assert spells(export, hour(1000)) == [("S1", 5.999, 12), ("S1", 12, 1000)]
    events = values(
        stored(spark, export, store, REFRESH_EVENTS), "quiet_since", "batch", "event"
    )
    assert [event for *_, event in events] == [
        "due",
        "withdrawn",
        "due",
        "due",
        "resumed",
    ]
    assert spark.read.parquet(f"{store}/{SIGNALS.name}").count() < 10


def test_monitored_shipments_are_updated_from_later_exports(export, spells, tmp_path):
    export.add(
        **make_open_shipment_tables(refreshed=0, gone=4), dock_scans=scans("new", 8)
    )
    assert spells(export, hour(5)) == [("refreshed", 0, None)]
    later_export = Export(tmp_path / "later").add(
        **make_open_shipment_tables(refreshed=6, new=7)
    )
    for table in ("shipments.parquet", "shipment_history.parquet"):
        (export.folder / table).rename(tmp_path / table)
        (later_export.folder / table).rename(export.folder / table)
    expected = [("new", 8, None), ("refreshed", 0, None), ("refreshed", 6, None)]
    assert spells(export, hour(20)) == expected


@given(st.lists(st.integers(0, 60)), st.integers(0, 20))
def test_merge_spans_is_independent_of_batch_boundaries(times, split_at):
    spans = [(time, time) for time in times]
    assert merge_spans([*merge_spans(spans[:split_at], 4), *spans], 4) == merge_spans(
        spans, 4
    )


def test_cloned_session_keeps_checkpoint_dir_set_at_runtime(spark, tmp_path):
    session = spark.newSession()
    # Mimic how SparkSession.builder applies its options to an existing session.
    session._jconf.setConfString(CHECKPOINT_DIR, str(tmp_path))
    assert _clone_session_with_state_store(session).conf.get(CHECKPOINT_DIR) == str(
        tmp_path
    )
