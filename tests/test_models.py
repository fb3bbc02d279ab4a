"""Test that the models outperform their baselines on holdout data without data leakage."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from statistics import mean, median

import pytest

from loadbay.plans.models import learning
from loadbay.plans.models.learning import DEFAULT_HOLDOUT_START as HOLDOUT
from loadbay.plans.models.learning import MODEL_QUALITY
from tests.brute_force.cartons import get_outbound_cartons
from tests.support.feeds import commands
from tests.support.results import collect_records, stored, values


def reported(spark, export, store):
    (metrics,) = collect_records(stored(spark, export, store, MODEL_QUALITY))
    return metrics


def copy_tables(source, *names):
    return {name: [dict(vars(row)) for row in source.rows(name)] for name in names}


def test_weight_model_outperforms_estimated_weights(spark, large, store):
    estimates = {c.lpn_id: c.estimated_weight for c in large.rows("cartons")}
    scored = collect_records(learning.carton_weight_model(spark, large, store))
    assert all(0 <= row["predicted_weight"] < float("inf") for row in scored)
    test_rows = [
        r
        for r in scored
        if r["data_split"] == "test" and estimates[r["lpn_id"]] is not None
    ]
    error = median(
        abs(r["predicted_weight"] - float(r["actual_weight"])) for r in test_rows
    )
    baseline = float(
        median(abs(estimates[r["lpn_id"]] - r["actual_weight"]) for r in test_rows)
    )
    assert error <= 0.8 * baseline
    metrics = reported(spark, large, store)
    assert [metrics["model_value"], metrics["baseline_value"]] == pytest.approx(
        [error, baseline], rel=0.01
    )
    assert os.listdir(f"{store}/{learning.MODELS_DIR}") == [metrics["run"]]


def test_holdout_weights_do_not_leak_into_predictions(spark, sample, export):
    tables = copy_tables(sample, "cartons", "carton_lines", "item_bom")
    for carton in tables["cartons"]:
        if (
            carton["weight"]
            and carton["last_updated_dttm"]
            and carton["last_updated_dttm"] >= HOLDOUT
        ):
            carton["weight"] += Decimal(50)
    before, after = (
        learning.carton_weight_model(spark, e) for e in (sample, export.add(**tables))
    )
    assert values(after, "lpn_id", "predicted_weight") == values(
        before, "lpn_id", "predicted_weight"
    )


def test_mismatch_risk_model_meets_auc_threshold(spark, large, store):
    scored = collect_records(learning.asn_mismatch_risk_model(spark, large, store))
    assert all(0 <= row["risk"] <= 1 for row in scored)
    negatives, positives = (
        sorted(
            r["risk"]
            for r in scored
            if (r["data_split"], r["mismatch"]) == ("test", label)
        )
        for label in (0, 1)
    )
    ranks = [
        (bisect_left(negatives, risk) + bisect_right(negatives, risk)) / 2
        for risk in positives
    ]
    auc = mean(ranks) / len(negatives)
    assert auc >= 0.65
    assert reported(spark, large, store)["model_value"] == pytest.approx(auc, abs=0.001)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, sample, export):
    tables = copy_tables(
        sample, "shipments", "shipment_history", "cartons", "carton_lines"
    )
    holdout_ids = {
        s.tc_shipment_id
        for s in sample.rows("shipments")
        if s.created_dttm and s.created_dttm >= HOLDOUT
    }
    for row in tables["shipment_history"]:
        if row["tc_shipment_id"] in holdout_ids:
            row["shipment_status"] = {84: 85, 85: 84}.get(row["shipment_status"])
    before, after = (
        learning.asn_mismatch_risk_model(spark, e)
        for e in (sample, export.add(**tables))
    )
    assert values(after, "tc_shipment_id", "risk") == values(
        before, "tc_shipment_id", "risk"
    )


def split(label, time, unlabelled_split):
    return (
        unlabelled_split
        if label is None
        else "test" if time and time >= HOLDOUT else "train"
    )


def test_edge_case_cartons_get_expected_split_and_valid_weight(spark, awkward):
    packed_lpn_ids = {line.lpn_id for line in awkward.rows("carton_lines")}
    expected = [
        (
            c.lpn_id,
            split(c.weight or None, c.last_updated_dttm, "unweighed"),
            c.weight or None,
        )
        for c in get_outbound_cartons(awkward)
        if c.lpn_id in packed_lpn_ids
    ]
    scored = values(learning.carton_weight_model(spark, awkward))
    assert [row[:3] for row in scored] == expected
    assert all(0 <= row[3] < float("inf") for row in scored)


def test_edge_case_shipments_get_expected_split_and_valid_risk(spark, awkward):
    statuses = {
        h.tc_shipment_id: h.shipment_status for h in awkward.rows("shipment_history")
    }
    closed_shipments = [s for s in awkward.rows("shipments") if s.shipment_status == 80]
    labels = [
        {84: 1, 85: 0}.get(statuses.get(s.tc_shipment_id)) for s in closed_shipments
    ]
    scored = values(learning.asn_mismatch_risk_model(spark, awkward))
    assert [row[:3] for row in scored] == [
        (s.tc_shipment_id, split(label, s.created_dttm, "open"), label)
        for s, label in zip(closed_shipments, labels)
    ]
    assert all(0 <= row[3] <= 1 for row in scored)


@pytest.mark.parametrize(("status", "risk"), [(84, 1.0), (85, 0.0), (60, 0.5)])
def test_risk_model_handles_insufficient_training_data(spark, export, status, risk):
    export.add(
        shipments=[{"tc_shipment_id": "S1", "shipment_id": 1, "shipment_status": 80}],
        shipment_history=[{"tc_shipment_id": "S1", "shipment_status": status}],
    )
    assert values(learning.asn_mismatch_risk_model(spark, export), "risk") == [risk]


def test_weight_model_handles_single_carton_with_unknown_items(spark, export):
    carton = {
        "lpn_id": 1,
        "tc_lpn_id": "A",
        "lpn_type": 1,
        "inbound_outbound_indicator": "O",
    }
    export.add(
        cartons=[{**carton, "weight": Decimal(3)}],
        carton_lines=[{"lpn_detail_id": 1, "lpn_id": 1}],
    )
    assert values(learning.carton_weight_model(spark, export), "predicted_weight") == [
        3.0
    ]


def test_forecast_outperforms_hourly_mean_baseline(spark, large, store):
    prints = [
        (c["printer"], c["command_time"].replace(minute=0))
        for c in large.by_sql("accepted_commands")
        if c["command_type"] == "Printer" and c["command_time"]
    ]
    counts = Counter(prints)
    train_counts = Counter((p, time.hour) for p, time in prints if time < HOLDOUT)
    forecast = values(learning.print_volume_forecast(spark, large, store))
    assert len(forecast) == 168 * len({printer for printer, _ in train_counts})
    assert all(
        actual == counts[printer, hour] and pred >= 0
        for printer, hour, actual, pred in forecast
    )
    error = sum((pred - actual) ** 2 for _, _, actual, pred in forecast)
    baseline = sum(
        (train_counts[printer, time.hour] / 23 - actual) ** 2
        for printer, time, actual, _ in forecast
    )
    assert error <= baseline
    metrics = reported(spark, large, store)
    assert [metrics["model_value"], metrics["baseline_value"]] == pytest.approx(
        [error, baseline]
    )


def test_forecast_baseline_averages_over_23_calendar_days(spark, export, store):
    timestamps = ["20240610_0900"] * 23 + ["20240531_0900"]
    export.add(
        command_feed=commands(
            *(f"{timestamp} : Printer|7|Q1|" for timestamp in timestamps)
        )
    )
    learning.print_volume_forecast(spark, export, store)
    assert reported(spark, export, store)["baseline_value"] == 7


def test_holdout_commands_do_not_leak_into_forecast(spark, sample, export):
    accepted = sample.by_sql("accepted_commands")
    holdout_ids = {
        c["feed_id"]
        for c in accepted
        if c["command_time"] and c["command_time"] >= HOLDOUT
    }
    export.add(
        command_feed=[
            vars(row)
            for row in sample.rows("command_feed")
            if row.feed_id not in holdout_ids
        ]
    )
    before, after = (
        learning.print_volume_forecast(spark, e).drop("actual_prints")
        for e in (sample, export)
    )
    assert values(after) == values(before)
