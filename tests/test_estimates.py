"""Tests that sketch-based estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from loadbay.operators.volumes import find_frequent_items
from loadbay.plans.carrier.replies import approx_response_latency
from loadbay.plans.cartons.structure import approx_heavy_items
from loadbay.plans.commands.printers import approx_printed_cartons
from loadbay.sources.schemas import ITEM_BOM
from tests.brute_force.cartons import group_rows
from tests.support.results import values


@pytest.fixture(params=["awkward", "large"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_all_frequent_items_are_found_with_counts_within_tolerance(spark, tables):
    exact_counts = Counter(
        line.item_id for line in tables.rows("carton_lines") if line.item_id is not None
    )
    tolerance = 0.0005 * exact_counts.total()
    components = group_rows(tables.rows("item_bom"), "item_id_hdr")
    actual = values(approx_heavy_items(spark, tables))
    assert {
        item for item, line_count in exact_counts.items() if line_count >= 2 * tolerance
    } <= {row[0] for row in actual}
    for item, estimate, is_bom_complete in actual:
        assert exact_counts[item] >= tolerance >= abs(estimate - exact_counts[item])
        records = [
            (b.quantity_dtl, b.unit_weight_dtl, b.tariff) for b in components[item]
        ]
        assert is_bom_complete == (
            bool(records) and all(None not in record for record in records)
        )


def test_frequent_items_handle_empty_input_and_empty_partitions(
    spark, export, configure
):
    configure("spark.sql.adaptive.enabled", False)
    assert values(approx_heavy_items(spark, export)) == []
    export.add(carton_lines=[{"lpn_detail_id": 1, "lpn_id": 1, "item_id": 5}])
    assert values(approx_heavy_items(spark, export)) == [(5, 1, False)]


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2500 = 1 THEN -2 ELSE id END AS item_id"
    )
    ((item, estimate, _),) = values(
        find_frequent_items(lines_df, ITEM_BOM.empty(spark))
    )
    assert item == -1 and abs(estimate - 1000) <= 500


def test_distinct_printed_carton_counts_are_within_five_percent(spark, tables):
    printed_cartons = defaultdict(list)
    for command in tables.by_sql("accepted_commands"):
        if command["command_type"] == "Printer" and command["command_time"]:
            for day in (f"{command['command_time']:%Y-%m-%d}", "(all)"):
                printed_cartons[command["printer"], day].append(
                    command["command_value"]
                )
    actual = values(approx_printed_cartons(spark, tables))
    assert [row[:2] for row in actual] == sorted(printed_cartons)
    for printer, day, print_count, estimate in actual:
        exact_count = len(set(printed_cartons[printer, day]))
        assert print_count == len(printed_cartons[printer, day])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_latency_percentiles_are_within_half_percent_rank_error(spark, tables):
    date_by_id = {
        m.req_resp_id: m.created_dttm.date() for m in tables.rows("carrier_messages")
    }
    latencies = defaultdict(list)
    for pair in tables.by_sql("request_response_pairing"):
        if pair["response_id"] is not None:
            latencies[pair["operation"], date_by_id[pair["request_id"]]].append(
                pair["latency_ms"]
            )
    actual = values(approx_response_latency(spark, tables))
    assert [row[:2] for row in actual] == sorted(latencies)
    for operation, day, pair_count, *estimates in actual:
        sorted_latencies = sorted(latencies[operation, day])
        assert pair_count == len(sorted_latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * pair_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * pair_count), pair_count)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )
