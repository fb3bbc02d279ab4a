from datetime import timedelta

import pytest

from loadbay.functions.times import DEFAULT_AS_OF as AS_OF
from loadbay.operators.sizing import BROADCAST_BYTES, input_bytes
from loadbay.plans.history import close_out, maintenance, reports, steps
from loadbay.plans.history.maintenance import (
    CATCH_UP_PASSES,
    EXPORT_EVENTS,
    HISTORY_LOCK,
)
from loadbay.plans.notices import checks
from loadbay.plans.notices.readings import get_notices_with_references
from loadbay.plans.pending import PENDING_COMMANDS
from loadbay.sources.locks import LockBusyError
from loadbay.sources.problems import ERRORS
from loadbay.sources.schemas import SHIPMENT_HISTORY
from loadbay.sources.warehouse import Warehouse
from tests.expected import compute_expected_rows
from tests.support.awkward import SHIPMENTS
from tests.support.documents import carton_asn, notice, order_asn
from tests.support.results import assert_same_rows, collect_records, stored, values
from tests.support.stops import stopped_before_committing

DEPARTED_AT = AS_OF - timedelta(hours=1)


def make_history_row(shipment, status, **more):
    base_fields = {
        "tc_shipment_id": shipment,
        "shipment_id": 1,
        "shipment_status": status,
    }
    return {**base_fields, "invoice_verified": "N", "last_updated_dttm": AS_OF, **more}


@pytest.fixture
def miscounted(export):
    """Add a closed five-unit shipment with a matching order ASN and a mismatched carton ASN."""
    asn_fields = {"reference_id": "S1", "created_dttm": AS_OF}
    shipped = {
        "lpn_type": 1,
        "inbound_outbound_indicator": "O",
        "lpn_facility_status": 90,
    }
    s1_fields = {
        "tc_shipment_id": "S1",
        "outpt_shipment_id": "S1",
        "shipped_dttm": DEPARTED_AT,
    }
    messages = [
        ("LPNLevelASN", notice(carton_asn("S1", [("C1", [4])]))),
        ("POLevelASN", notice(order_asn("S1", [5]))),
        ("POLevelASN", "<cut off"),
    ]
    return export.add(
        shipments=[{"tc_shipment_id": "S1", "shipment_id": 1, "shipment_status": 80}],
        cartons=[{"lpn_id": 1, "tc_lpn_id": "C1", **shipped, **s1_fields}],
        carton_lines=[{"lpn_detail_id": 1, "lpn_id": 1, "size_value": 5}],
        asn_messages=[
            {
                "message_id": message_id,
                "msg_type": msg_type,
                "xml_body": body,
                **asn_fields,
            }
            for message_id, (msg_type, body) in enumerate(messages, 1)
        ],
    )


def test_rerun_completes_interrupted_maintenance_pass(spark, awkward, store):
    with stopped_before_committing(store, SHIPMENT_HISTORY):
        maintenance.history_maintenance_pass(spark, awkward, store)
    original_rows = [vars(row) for row in awkward.rows("shipment_history")]
    assert_same_rows(stored(spark, awkward, store, SHIPMENT_HISTORY), original_rows)

    expected = compute_expected_rows("history_maintenance_pass", awkward)
    for _ in range(2):
        assert_same_rows(
            maintenance.history_maintenance_pass(spark, awkward, store), expected
        )
    assert_same_rows(stored(spark, awkward, store, SHIPMENT_HISTORY), expected)
    expected_events = compute_expected_rows("history_export_events", awkward)
    assert_same_rows(stored(spark, awkward, store, EXPORT_EVENTS), expected_events)
    backfilled = compute_expected_rows("asn_reference_backfill", awkward)
    notices_df = get_notices_with_references(Warehouse(spark, awkward, store))
    references = values(notices_df, "message_id", "reference_id")
    assert set(references) == {
        (row["message_id"], row["reference_id"]) for row in backfilled
    }


def test_maintenance_pass_fails_when_lock_is_held(spark, export, store):
    with Warehouse(spark, export, store).lock(HISTORY_LOCK), pytest.raises(
        LockBusyError
    ):
        maintenance.history_maintenance_pass(spark, export, store)


def test_maintenance_pass_updates_only_selected_shipments(spark, awkward, store):
    selected_ids = SHIPMENTS[::3]
    maintenance.history_maintenance_pass(spark, awkward, store, shipments=selected_ids)
    full_pass_rows = compute_expected_rows("history_maintenance_pass", awkward)
    expected = [row for row in full_pass_rows if row["tc_shipment_id"] in selected_ids]
    expected += [
        vars(r)
        for r in awkward.rows("shipment_history")
        if r.tc_shipment_id not in selected_ids
    ]
    assert_same_rows(stored(spark, awkward, store, SHIPMENT_HISTORY), expected)


def test_mark_invoiced_handles_lines_above_broadcast_threshold(
    spark, sample, configure
):
    configure(BROADCAST_BYTES, input_bytes(Warehouse(spark, sample).lines) - 1)
    invoiced_df = steps.history_mark_invoiced(spark, sample)
    assert_same_rows(
        invoiced_df, compute_expected_rows("history_mark_invoiced", sample)
    )


def test_individual_steps_match_full_maintenance_pass(spark, awkward, store):
    steps.history_insert_new(spark, awkward, store)
    assert collect_records(steps.history_insert_new(spark, awkward, store)) == []
    closed_df = steps.history_status_rebuild(spark, awkward, store, reasons=["closed"])
    assert set(values(closed_df, "reason")) == {"closed"}
    steps.history_status_rebuild(spark, awkward, store)
    steps.history_mark_invoiced(spark, awkward, store)
    steps.history_verify_invoiced(spark, awkward, store)
    steps.history_final_refresh(spark, awkward, store)
    expected = compute_expected_rows("history_maintenance_pass", awkward)
    assert_same_rows(stored(spark, awkward, store, SHIPMENT_HISTORY), expected)
    events = values(
        stored(spark, awkward, store, EXPORT_EVENTS), "tc_shipment_id", "event_type"
    )
    expected_events = compute_expected_rows("history_export_events", awkward)
    assert events == sorted(
        (row["tc_shipment_id"], row["event_type"]) for row in expected_events
    )


def test_strict_and_default_passes_with_same_as_of_are_distinct_runs(
    spark, miscounted, store
):
    for strict, status in (True, 82), (False, 84):
        history_df = maintenance.history_maintenance_pass(
            spark, miscounted, store, strict=strict
        )
        assert values(history_df, "shipment_status") == [status]


@pytest.mark.parametrize(("strict", "status"), [(False, 85), (True, 82)])
def test_only_strict_pass_preserves_carton_mismatch_status(
    spark, miscounted, strict, status
):
    history_df = maintenance.history_maintenance_pass(spark, miscounted, strict=strict)
    assert values(history_df, "shipment_status", "invoice_date") == [
        (status, DEPARTED_AT)
    ]


def test_catch_up_reports_rows_changed_per_pass(spark, miscounted, store):
    miscounted.add(
        shipment_history=[
            make_history_row("S1", 81, nominal_qty=5, invoice_date=DEPARTED_AT)
        ]
    )
    history_df = maintenance.history_catch_up(spark, miscounted, store)
    assert values(history_df, "shipment_status", "passes") == [(85, 2)]
    assert values(
        stored(spark, miscounted, store, SHIPMENT_HISTORY), "shipment_status"
    ) == [85]
    report_df = stored(spark, miscounted, store, CATCH_UP_PASSES)
    assert values(report_df, "pass_number", "rows_changed") == [(1, 1), (2, 1), (3, 0)]


def test_explicit_invoice_date_determines_eligible_notices(spark, miscounted):
    miscounted.add(shipment_history=[make_history_row("S1", 80)])
    result_df = steps.history_mark_invoiced(
        spark, miscounted, shipments=["S1"], invoice_date=AS_OF
    )
    assert values(result_df, "shipment_status", "invoice_date") == [(84, AS_OF)]
    with pytest.raises(ValueError):
        steps.history_mark_invoiced(spark, miscounted, invoice_date=AS_OF)


def test_verify_invoiced_logs_malformed_notices_and_missing_dates(
    spark, miscounted, store
):
    miscounted.add(shipment_history=[make_history_row("S1", 83)])
    steps.history_verify_invoiced(spark, miscounted, store)
    errors = values(stored(spark, miscounted, store, ERRORS), "subject_id", "reason")
    assert errors == [("3", "malformed"), ("S1", "no_invoice_date")]


def test_each_asn_check_logs_errors_only_for_its_own_notices(spark, miscounted, store):
    miscounted.add(
        shipment_history=[make_history_row("S1", 81), make_history_row("S2", 83)]
    )
    checks.asn_lpn_check(spark, miscounted, store)
    checks.asn_po_check(spark, miscounted, store)
    errors = values(stored(spark, miscounted, store, ERRORS), "job", "subject_id")
    assert errors == [("asn_lpn_check", "S1"), ("asn_po_check", "S2")]


def test_event_export_is_idempotent(spark, miscounted, store):
    miscounted.add(shipment_history=[make_history_row("S1", 60)])
    for _ in range(2):
        maintenance.history_export_events(spark, miscounted, store)
    queued_events = values(
        stored(spark, miscounted, store, EXPORT_EVENTS), "seq_no", "event_type"
    )
    assert queued_events == [(1, "closed"), (2, "invoiced")]


def test_carton_count_includes_requested_shipments_that_do_not_exist(spark, miscounted):
    counts_df = reports.invoiced_carton_count(spark, miscounted, numbers=["S1", "S9"])
    assert values(counts_df) == [("S1", 1), ("S9", -8)]


def test_full_rebuild_drops_purged_shipments(spark, miscounted, store):
    miscounted.add(shipment_history=[make_history_row("purged", 85)])
    steps.history_full_row(spark, miscounted, store)
    assert values(
        stored(spark, miscounted, store, SHIPMENT_HISTORY), "tc_shipment_id"
    ) == ["S1"]


def test_final_refresh_is_skipped_outside_scheduled_hour(spark, awkward):
    later = AS_OF + timedelta(minutes=30)
    assert (
        collect_records(steps.history_final_refresh(spark, awkward, as_of=later)) == []
    )


def test_header_refreshes_on_any_change_when_min_changes_is_one(spark, awkward):
    headers_df = reports.history_header_refresh(spark, awkward, min_changes=1)
    actual = set(values(headers_df, "changed_fields", "refreshed"))
    assert actual == {(changes, changes > 0) for changes in range(6)}


def test_invoice_sweep_adds_requested_closed_shipments_without_duplicates(
    spark, export, store
):
    parcel = {
        "carrier": "ITGL",
        "ship_via": "IUE1",
        "invoice_date": AS_OF - timedelta(hours=3),
    }
    rows = [
        make_history_row("old", 81, **parcel),
        make_history_row("closed", 80),
        make_history_row("open", 60),
    ]
    export.add(shipment_history=rows)
    assert collect_records(close_out.invoice_sweep(spark, export, store)) == []
    for _ in range(2):
        close_out.invoice_sweep(
            spark, export, store, minutes=180, also=["old", "closed", "open"]
        )
    assert values(stored(spark, export, store, PENDING_COMMANDS)) == [
        (name, f"LoadAndInvoice|{s}|0|", "invoice_sweep", name, s, AS_OF)
        for s, name in (("closed", "closed_202407010130"), ("old", "old_202407010130"))
    ]


def test_nightly_close_out_resumes_after_failure_without_repeating_pass(
    spark, awkward, store
):
    with stopped_before_committing(store, PENDING_COMMANDS):
        close_out.nightly_close_out(spark, awkward, store)
    expected = compute_expected_rows("nightly_close_out", awkward)
    assert_same_rows(close_out.nightly_close_out(spark, awkward, store), expected)
    assert len(Warehouse(spark, awkward, store).stored(SHIPMENT_HISTORY).commits()) == 1
    assert stored(spark, awkward, store, PENDING_COMMANDS).count() == len(expected)
