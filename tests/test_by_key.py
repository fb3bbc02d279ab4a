"""Tests for key lookups through keyed stores and SQL lookup functions."""

import re

import pytest

from loadbay.operators.hot_keys import HOT_KEY_ROWS
from loadbay.plans.carrier.applying import apply_create_responses
from loadbay.plans.cartons import by_key
from loadbay.plans.cartons.by_key import CARTON_STORE, carton_lookup_store, carton_trace
from loadbay.plans.cartons.sql_functions import sql_lookup_functions
from loadbay.plans.history.reports import shipment_stats
from loadbay.plans.keyed import ROW_GROUP_BYTES, KeyedStore
from loadbay.sources.problems import QUARANTINE
from loadbay.sources.warehouse import Warehouse
from tests.expected import compute_expected_rows
from tests.support.dock import make_create_response
from tests.support.exports import Export
from tests.support.feeds import OUTBOUND
from tests.support.results import assert_same_rows, collect_records, stored, values


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df) -> int:
    """Collect the DataFrame and return the number of rows its scans output before filtering."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).longMetric("numOutputRows").value() for i in range(scans.size())
    )


@pytest.fixture(scope="module")
def loaded(spark, large, tmp_path_factory):
    """Load the large export into a store with small row groups, using a separate session."""
    store = str(tmp_path_factory.mktemp("keyed"))
    session = spark.newSession()
    session.conf.set(ROW_GROUP_BYTES, 2**15)
    carton_lookup_store(session, large, store)
    return store


def test_point_lookup_scans_small_fraction_of_each_table(
    spark, large, loaded, configure, tmp_path
):
    configure("spark.sql.adaptive.enabled", "false")
    expected = next(
        row
        for row in compute_expected_rows("carton_lookup_store", large)
        if row["doc_id"] and row["units"]
    )
    lookup_keys = [expected["tc_lpn_id"], expected["tc_lpn_id"], "unknown"]
    result_df = carton_lookup_store(
        spark, tmp_path / "no export", loaded, numbers=lookup_keys
    )
    assert (
        expected in collect_records(result_df) and count_scanned_rows(result_df) < 6000
    )

    tables = KeyedStore(Warehouse(spark, large, loaded), CARTON_STORE).tables()
    row_counts = [tables[name].rows.count() for name in ("cartons", "lines", "docs")]
    assert row_counts == [
        len(large.rows(name)) for name in ("cartons", "carton_lines", "label_docs")
    ]
    numbers_df = tables["numbers"].rows
    assert (
        count_scanned_rows(numbers_df.where(f"tc_lpn_id = '{lookup_keys[0]}'"))
        < row_counts[0] / 20
    )
    # This key is within a row group's min/max range, so only the bloom filter can skip the group.
    assert count_scanned_rows(numbers_df.where(f"tc_lpn_id = '{lookup_keys[0]}x'")) == 0


def test_bucketed_join_of_cartons_and_lines_avoids_shuffle(
    spark, large, loaded, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    bucketed_df, unbucketed_df = (
        shipment_stats(spark, large, loaded, by_key=flag) for flag in (True, False)
    )
    assert "hashpartitioning(lpn_id" in get_executed_plan(unbucketed_df)
    assert "hashpartitioning(lpn_id" not in get_executed_plan(bucketed_df)
    assert_same_rows(bucketed_df, compute_expected_rows("shipment_stats", large))


def test_hot_keys_are_excluded_from_buckets_and_reload_overwrites_store(
    spark, export, store, configure, monkeypatch, tmp_path
):
    configure(HOT_KEY_ROWS, 20)
    monkeypatch.setattr(by_key, "MOST_IDS_IN_FILTER", 2)
    export.add(
        cartons=[{"lpn_id": n, "tc_lpn_id": "AAAB"[n]} for n in range(4)],
        carton_lines=[{"lpn_detail_id": n, "lpn_id": min(n, 2)} for n in range(100)],
    )
    result_df = carton_lookup_store(spark, export, store, numbers=["A"])
    assert values(result_df, "lpn_id", "line_count") == [(0, 1), (1, 1), (2, 98)]
    lines = KeyedStore(Warehouse(spark, export, store), CARTON_STORE).tables()["lines"]
    assert [part_df.count() for part_df in lines] == [2, 98]

    carton_lookup_store(spark, Export(tmp_path / "later").add(), store)
    assert (
        collect_records(carton_lookup_store(spark, export, store, numbers=["A"])) == []
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_trace_lookup_by_carton_number_reads_from_store(
    spark, awkward, store, tmp_path
):
    carton_trace(spark, awkward, store)
    expected_rows = compute_expected_rows("carton_trace", awkward)
    carton_number = max(expected_rows, key=lambda row: row["seq_no"])["carton_number"]
    result_df = carton_trace(
        spark, tmp_path / "no export", store, numbers=[carton_number, "unknown"]
    )
    assert_same_rows(
        result_df,
        [row for row in expected_rows if row["carton_number"] == carton_number],
    )
    quarantined_sources = set(
        values(stored(spark, awkward, store, QUARANTINE), "source")
    )
    assert quarantined_sources == {
        "asn_messages",
        "carrier_messages",
        "label_responses",
    }


def test_sql_lookups_accept_literals_and_nulls_and_reflect_store_updates(
    spark, dock, store
):
    def run_query(sql):
        return values(sql_lookup_functions(spark, dock, store, sql=sql))

    query = "SELECT carton_ship_via({0}) a, carton_label_url({0}) b, invoiced_carton_count({1}) c"
    shipped = {"tc_shipment_id": "S1", "lpn_facility_status": 90, **OUTBOUND}
    dock.add(
        shipments=[
            {"tc_shipment_id": name, "shipment_id": 1} for name in ("S1", "empty")
        ],
        cartons=[{"lpn_id": 7, "tc_lpn_id": "C", **shipped}],
        carrier_messages=[make_create_response(1, "C", 0)],
    )
    assert run_query(query.format("NULL", "NULL")) == [("ERRR", "0", -8)]
    assert run_query(query.format("'A'", "'empty'")) == [("UEGD", "A", None)]
    apply_create_responses(spark, dock, store)
    assert values(spark.sql(query.format("'C'", "'S1'"))) == [("SHPD", "http://l/C", 1)]
    assert (
        run_query(
            """SELECT tc_shipment_id, tc_lpn_id, doc_url FROM loadbay_shipments,
           LATERAL shipment_cartons(tc_shipment_id), LATERAL carton_labels(tc_lpn_id)"""
        )
        == [("S1", "C", "http://l/C")]
    )


def test_sql_lookups_are_planned_as_joins_and_push_down_literal_filters(
    spark, sample, configure
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    all_keys_plan = get_executed_plan(sql_lookup_functions(spark, sample))
    assert not re.search("NestedLoop|Cartesian|Python", all_keys_plan)
    query = (
        "SELECT carton_ship_via('7'), carton_label_url('7'), invoiced_carton_count('7')"
    )
    scans = re.findall(
        "FileScan.*", get_executed_plan(sql_lookup_functions(spark, sample, sql=query))
    )
    filters = [
        re.search(r"DataFilters: \[.*?]", s)[0] for s in scans if "setup_codes" not in s
    ]
    assert (
        filters
        and [data_filter for data_filter in filters if "= 7)" not in data_filter] == []
    )
