"""Tests for incrementally updating one store from successive exports with changing rows."""

import re
from datetime import timedelta

import pytest

from loadbay import codes
from loadbay.functions.times import DEFAULT_AS_OF as AS_OF
from loadbay.functions.xml_reader import with_xml_fields
from loadbay.plans.carrier.applying import CARTON_EVENTS, apply_create_responses
from loadbay.plans.history.reports import shipment_stats
from loadbay.plans.notices import readings
from loadbay.plans.notices.checks import asn_lpn_check
from loadbay.plans.notices.intake import asn_reference_backfill
from loadbay.plans.setup.following import follow_export
from loadbay.plans.setup.housekeeping import warehouse_export_ingest
from loadbay.sources.problems import QUARANTINE
from loadbay.sources.schemas import CARTONS, LABEL_DOCS
from loadbay.sources.warehouse import Warehouse
from tests.expected import compute_expected_rows
from tests.support import documents as doc
from tests.support.awkward import generate_edge_case_tables
from tests.support.exports import Export
from tests.support.feeds import OUTBOUND, message
from tests.support.results import assert_same_rows, stored, values
from tests.support.stops import stopped_before_committing

PACKED_CARTON = {"lpn_id": 1, "tc_lpn_id": "A", "lpn_facility_status": 20, **OUTBOUND}
LOADED_CARTON = PACKED_CARTON | {
    "lpn_facility_status": codes.LOADED,
    "tc_shipment_id": "S1",
}
SHIPPED_CARTON = LOADED_CARTON | {"lpn_facility_status": codes.SHIPPED}


@pytest.fixture
def next_export(tmp_path_factory):
    return lambda **tables: Export(tmp_path_factory.mktemp("export")).add(**tables)


def make_create_response(number, *cartons):
    units = (
        doc.created_unit(carton, f"T{carton}", f"http://l/{carton}")
        for carton in cartons
    )
    return message(
        number, codes.CREATE_CONTEXT, doc.response("CreateShipUnits", *units)
    )


def make_carton_notice(result_code, quantity=3, shipment="S1", number=1):
    metadata = {
        "message_id": number,
        "msg_type": codes.CARTON_NOTICE,
        "created_dttm": AS_OF,
    }
    body = doc.notice(doc.carton_asn(shipment, [("A", [quantity])]))
    return {**metadata, "result_code": result_code, "xml_body": body}


def label(doc_id, carton, **overrides):
    return {
        "doc_id": doc_id,
        "object_id": carton,
        "doc_type": "1",
        "doc_url": "old",
        **overrides,
    }


def test_carton_ships_and_notice_is_verified_across_three_exports(
    spark, next_export, store, parsed
):
    invoiced = {"shipment_status": 81, "invoice_date": AS_OF - timedelta(hours=1)}
    static_tables = {
        "shipments": [{"tc_shipment_id": "S1", "shipment_id": 1}],
        "shipment_history": [
            {"tc_shipment_id": "S1", "cartons": 1, "nominal_qty": 3, **invoiced}
        ],
        "carton_lines": [{"lpn_detail_id": 1, "lpn_id": 1, "size_value": 3}],
        "carrier_messages": [make_create_response(7, "A")],
    }
    results = []
    for carton, result_code in (
        (PACKED_CARTON, None),
        (LOADED_CARTON, 10),
        (SHIPPED_CARTON, 25),
    ):
        notices = [make_carton_notice(result_code)]
        export = next_export(cartons=[carton], asn_messages=notices, **static_tables)
        progress = values(follow_export(spark, export, store))
        results.append(
            (progress, values(asn_lpn_check(spark, export, store), "shipment_status"))
        )
    assert results == [
        ([], [82]),
        ([("S1", 1, 0, 1, 1, 0, 0, 0)], [82]),
        ([("S1", 1, 1, 1, 1, 1, 3, 0)], [83]),
    ]
    cartons_df = stored(spark, export, store, CARTONS)
    assert values(cartons_df, "lpn_facility_status", "tracking_nbr") == [(90, "TA")]
    assert values(shipment_stats(spark, export, store), "nominal_qty") == [3]
    assert values(asn_reference_backfill(spark, export, store), "outcome") == ["filled"]
    assert parsed == {"message_id": [1], "req_resp_id": [7]}


def test_label_docs_merge_applied_responses_with_latest_export(
    spark, next_export, store
):
    first_export = next_export(
        label_docs=[label(1, "A")], carrier_messages=[make_create_response(1, "A", "B")]
    )
    apply_create_responses(spark, first_export, store)
    other_docs = [label(doc_id, "other") for doc_id in range(2, 100)]
    second_export = next_export(
        label_docs=[label(1, "A", stat_code=99, print_count=4), *other_docs]
    )
    docs = values(
        stored(spark, second_export, store, LABEL_DOCS),
        "doc_url",
        "stat_code",
        "print_count",
    )
    assert docs == [
        ("http://l/A", 99, 4),
        ("http://l/B", 2, 1),
        *[("old", None, None)] * 98,
    ]


def test_patch_join_is_pruned_when_no_patched_column_is_selected(
    spark, next_export, store
):
    export = next_export(
        cartons=[PACKED_CARTON], carrier_messages=[make_create_response(1, "A")]
    )
    apply_create_responses(spark, export, store)
    cartons_df = stored(spark, export, store, CARTONS)
    for column, expect_join in ("tracking_nbr", True), ("lpn_facility_status", False):
        assert (
            any(
                CARTONS.patches.name in f
                for f in cartons_df.select(column).inputFiles()
            )
            == expect_join
        )


def test_response_applies_to_late_arriving_carton_after_ingest(
    spark, next_export, store
):
    # The second response and the second notice are deliberately truncated.
    responses = [make_create_response(1, "A"), message(2, codes.CREATE_CONTEXT, "<cut")]
    first_export = next_export(carrier_messages=responses)
    warehouse_export_ingest(
        spark, first_export, store, also=["label_docs", "asn_messages"]
    )
    follow_export(spark, first_export, store)
    malformed = make_carton_notice(None, number=2) | {"xml_body": "<tXML>"}
    second_export = next_export(
        cartons=[SHIPPED_CARTON], asn_messages=[make_carton_notice(25), malformed]
    )
    assert values(follow_export(spark, second_export, store)) == [
        ("S1", 1, 1, 1, 1, 1, 3, 0)
    ]
    assert values(stored(spark, second_export, store, QUARANTINE), "raw_text") == [
        "<cut",
        "<tXML>",
    ]


def test_changed_bodies_are_reparsed_and_purged_notices_are_dropped(
    spark, next_export, store, parsed
):
    notices = [make_carton_notice(25, number=n) for n in (1, 2, 3)]
    follow_export(
        spark, next_export(cartons=[SHIPPED_CARTON], asn_messages=notices), store
    )
    updated_notices = [notices[0], make_carton_notice(25, 50, number=2)]
    second_export = next_export(cartons=[SHIPPED_CARTON], asn_messages=updated_notices)
    assert values(follow_export(spark, second_export, store), "notices", "lpn_qty") == [
        (2, 53)
    ]
    assert parsed["message_id"] == [1, 2, 3, 2]


def test_bodies_in_processed_files_are_not_rescanned(
    spark, next_export, store, monkeypatch
):
    for _ in range(2):
        export = next_export(asn_messages=[make_carton_notice(25)])
        asn_reference_backfill(spark, export, store)
    fetched_ids = []
    monkeypatch.setattr(
        readings,
        "pick_by_id",
        lambda _, ids_df, __: fetched_ids.extend(values(ids_df)) or (),
    )
    assert values(asn_reference_backfill(spark, export, store), "reference_id") == [
        "S1"
    ]
    assert fetched_ids == []


def test_new_bodies_in_single_file_are_parsed_across_multiple_partitions(
    spark, next_export, store, monkeypatch, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    partition_ids = {"message_id": set(), "req_resp_id": set()}

    def record_partition_ids(df, *args):
        (key,) = partition_ids.keys() & df.columns
        partition_ids[key] |= set(values(df.selectExpr("spark_partition_id() AS task")))
        return with_xml_fields(df, *args)

    for module in ("notices", "responses"):
        monkeypatch.setattr(
            f"loadbay.operators.{module}.with_xml_fields", record_partition_ids
        )
    export = next_export(
        cartons=[SHIPPED_CARTON],
        asn_messages=[make_carton_notice(25, number=n) for n in range(40)],
        carrier_messages=[make_create_response(n, "A") for n in range(40)],
    )
    assert values(follow_export(spark, export, store)) == [
        ("S1", 1, 1, 1, 1, 40, 120, 0)
    ]
    assert min(map(len, partition_ids.values())) > 4


def test_report_does_not_sort_labels_or_stale_parsed_notices(
    spark, next_export, store, capsys
):
    for count in (1, 2):
        notices = [make_carton_notice(25, number=n) for n in range(count)]
        docs = [label(1, "A"), label(2, "A", doc_url=None)]
        export = next_export(
            cartons=[SHIPPED_CARTON], label_docs=docs, asn_messages=notices
        )
        report_df = follow_export(spark, export, store)
    report_df.explain()
    plan = capsys.readouterr().out
    # Only the two patch tables use sort-based aggregation.
    assert set(re.findall(r"SortAggregate\(key=\[(\w+)", plan)) == {"lpn_id", "doc_id"}
    assert "Window" not in plan
    assert values(report_df) == [("S1", 1, 1, 0, 0, 2, 6, 0)]


def test_incremental_run_matches_full_load_after_failed_commit(
    spark, next_export, awkward, store
):
    # Build an earlier export with half the rows of each table and all notices unprocessed.
    partial_tables = {
        name: rows[::2] for name, rows in generate_edge_case_tables(seed=7).items()
    }
    partial_tables["asn_messages"] = [
        row | {"result_code": None} for row in partial_tables["asn_messages"]
    ]
    first_export = next_export(**partial_tables)
    assert_same_rows(
        follow_export(spark, first_export, store),
        compute_expected_rows("follow_export", first_export),
    )
    with stopped_before_committing(store, LABEL_DOCS):
        follow_export(spark, awkward, store)
    assert_same_rows(
        follow_export(spark, awkward, store),
        compute_expected_rows("follow_export", awkward),
    )

    output_tables = (
        LABEL_DOCS,
        LABEL_DOCS.patches,
        CARTONS.patches,
        CARTON_EVENTS,
        QUARANTINE,
    )
    warehouse = Warehouse(spark, awkward, store)
    tables = [
        warehouse.stored(table) for table in (*output_tables, readings.NOTICE_READINGS)
    ]
    commits_before = [table.commits() for table in tables]
    follow_export(spark, awkward, store)
    assert [table.commits() for table in tables] == commits_before
