"""Reference implementation that processes one shipment at a time. Fresh rows and totals come from SQL."""

import math
from copy import copy
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

from loadbay import codes
from loadbay.functions.times import DEFAULT_AS_OF as AS_OF
from tests.brute_force.cartons import group_rows, get_outbound_cartons
from tests.brute_force.notices import (
    BY_ORDER,
    carton_totals_match,
    sum_eligible_notices,
)

SHIPMENT = "tc_shipment_id"
HEADER_COLUMNS = ("bol", "trailer_number", "carrier", "ship_via", "destination")


@cache
def _index_by_shipment(export, name):
    return {row[SHIPMENT]: row for row in export.by_sql(name)}


@cache
def _get_invoice_dates(export):
    """Return the earliest ship time of each shipment that has an invoice record."""
    shipped_cartons = group_rows(
        (c for c in get_outbound_cartons(export) if c.lpn_facility_status == 90),
        SHIPMENT,
    )
    return {
        shipment: min(
            (c.shipped_dttm for c in shipped_cartons[shipment] if c.shipped_dttm),
            default=None,
        )
        for shipment in {c.outpt_shipment_id for c in export.rows("cartons")}
    }


def _get_fresh_row(export, shipment):
    row = _index_by_shipment(export, "history_full_row").get(shipment)
    return row and SimpleNamespace(**row)


def _get_statuses(export, row):
    fresh_row = _get_fresh_row(export, row.tc_shipment_id)
    return row.shipment_status, fresh_row and fresh_row.shipment_status


def _awaits_invoicing(export, row):
    return _get_statuses(export, row) == (
        80,
        80,
    ) and row.tc_shipment_id in _get_invoice_dates(export)


def _awaits_check(export, row):
    return _get_statuses(export, row) in ((81, 80), (82, 80), (83, 80), (84, 80))


def _verify_row(export, row):
    """Verify the row in place and return the carton check result and order-level quantity."""
    cartons_match = (
        carton_totals_match(export, row) if row.shipment_status in (81, 82) else None
    )
    order_qty = (
        0 if cartons_match is False else sum_eligible_notices(export, row, BY_ORDER)[2]
    )
    result = (85, "Y") if order_qty == row.nominal_qty else (84, "O")
    row.shipment_status, row.invoice_verified = result
    return cartons_match, order_qty


def _build_invoiced_row(export, shipment):
    row = _get_fresh_row(export, shipment)
    row.shipment_status, row.invoice_date = 81, _get_invoice_dates(export)[shipment]
    _verify_row(export, row)
    return row


def _needs_rebuild(export, row):
    stored_status, live_status = _get_statuses(export, row)
    if (stored_status, live_status) == (60, 80) or (
        live_status == 120 and stored_status is not None and stored_status < 85
    ):
        return True
    is_stale = row.last_updated_dttm < AS_OF - timedelta(hours=4)
    return (
        is_stale
        and (stored_status, live_status) in ((60, 60), (80, 80))
        and not _awaits_invoicing(export, row)
    )


def _refresh_row(export, row):
    fresh_row = _get_fresh_row(export, row.tc_shipment_id)
    header_pairs = [
        (getattr(row, name), getattr(fresh_row, name, None)) for name in HEADER_COLUMNS
    ]
    if all(None not in pair and pair[0] != pair[1] for pair in header_pairs):
        vars(row).update({name: getattr(fresh_row, name) for name in HEADER_COLUMNS})
    totals = _index_by_shipment(export, "totals_on_board").get(row.tc_shipment_id, {})
    vars(row).update(
        {name: totals.get(name) for name in ("weight", "quantity", "nominal_qty")}
    )
    row.cartons = totals.get("cartons") or 0
    close_dates = _index_by_shipment(export, "trailer_close_dates").get(
        row.tc_shipment_id, {}
    )
    row.close_date_first = row.close_date_first or close_dates.get("close_date_first")
    row.close_date_last = close_dates.get("close_date_last")


def _simulate_pass(export, shipment, stored_row):
    row = copy(stored_row) or _get_fresh_row(export, shipment)
    if _needs_rebuild(export, row):
        row = _get_fresh_row(export, shipment)
    if _awaits_invoicing(export, row):
        row = _build_invoiced_row(export, shipment)
    if _awaits_check(export, row):
        _verify_row(export, row)
    is_recent = row.invoice_date and row.invoice_date > AS_OF - timedelta(days=3)
    if (
        row.shipment_status == 85
        and is_recent
        and row.last_updated_dttm < AS_OF - timedelta(days=1)
    ):
        _refresh_row(export, row)
    return row


def _get_initial_rows(export):
    stored_rows = {row.tc_shipment_id: row for row in export.rows("shipment_history")}
    return {s.tc_shipment_id: None for s in export.rows("shipments")} | stored_rows


def history_maintenance_pass(export):
    return [
        vars(_simulate_pass(export, *entry))
        for entry in _get_initial_rows(export).items()
    ]


def history_state_stream(export):
    for shipment, row in _get_initial_rows(export).items():
        yield vars(
            _simulate_pass(export, shipment, row)
            if _get_fresh_row(export, shipment)
            else row
        )


def history_catch_up(export):
    for shipment, row in _get_initial_rows(export).items():
        passes = 0
        while (updated_row := _simulate_pass(export, shipment, row)) != row:
            row, passes = updated_row, passes + 1
        yield {**vars(row), "passes": passes}


def history_mark_invoiced(export):
    pending_rows = [
        row for row in export.rows("shipment_history") if _awaits_invoicing(export, row)
    ]
    return [
        vars(_build_invoiced_row(export, row.tc_shipment_id)) for row in pending_rows
    ]


def history_verify_invoiced(export):
    for stored_row in export.rows("shipment_history"):
        if _awaits_check(export, stored_row):
            row = copy(stored_row)
            cartons_match, order_qty = _verify_row(export, row)
            yield {
                SHIPMENT: row.tc_shipment_id,
                "old_status": stored_row.shipment_status,
                "carton_check": cartons_match,
                "order_qty": order_qty,
                "shipment_status": row.shipment_status,
                "invoice_verified": row.invoice_verified,
            }


def history_verify_strict(export):
    for row in export.rows("shipment_history"):
        if _awaits_check(export, row):
            carton_check_failed = row.shipment_status in (
                81,
                82,
            ) and not carton_totals_match(export, row)
            order_check_passed = (
                sum_eligible_notices(export, row, BY_ORDER)[2] == row.nominal_qty
            )
            status, verification_code = (
                (82, "K")
                if carton_check_failed
                else (85, "Y") if order_check_passed else (84, "O")
            )
            yield {
                SHIPMENT: row.tc_shipment_id,
                "shipment_status": status,
                "invoice_verified": verification_code,
                "masked": carton_check_failed and order_check_passed,
            }


def compute_expected_load(export, shipment):
    count_row = _index_by_shipment(export, "invoiced_carton_count").get(shipment)
    expected_count = (count_row["count_code"] or 0) if count_row else -8
    return expected_count, math.ceil(max(expected_count, 0) / 100)


def nightly_close_out(export):
    reported_shipments = {
        d.object_id for d in export.rows("label_docs") if d.doc_type == "3"
    }
    rerouted_vias = {
        s.code_id
        for s in export.rows("setup_codes")
        if (s.code_type, s.carrier_code) == ("ALT_VIA", "UPS")
        if s.code_value in codes.INVOICED_ALTERNATES
        and s.code_id not in (None, s.code_value)
    }
    cartons_by_shipment = group_rows(export.by_sql("load_part_numbers"), SHIPMENT)
    for row in history_maintenance_pass(export):
        shipment, ship_via, invoice_date = (
            row[SHIPMENT],
            row["ship_via"],
            row["invoice_date"],
        )
        is_parcel = ship_via in rerouted_vias or (
            row["carrier"] == "ITGL" and ship_via in codes.INVOICED_VIAS
        )
        is_recent = invoice_date and invoice_date >= AS_OF - timedelta(minutes=120)
        if (
            is_parcel
            and is_recent
            and (row["shipment_status"] or 0) >= 81
            and shipment not in reported_shipments
        ):
            expected_count, part_count = compute_expected_load(export, shipment)
            sent_count = sum(
                carton["part_num"] <= part_count
                for carton in cartons_by_shipment[shipment]
            )
            yield {
                **{
                    c: row[c]
                    for c in (SHIPMENT, "shipment_status", "ship_via", "invoice_date")
                },
                "expected": expected_count,
                "parts": part_count,
                "sent_cartons": sent_count,
                "unsent_cartons": len(cartons_by_shipment[shipment]) - sent_count,
            }
