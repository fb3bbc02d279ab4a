"""Test physical plans for performance problems that small datasets would not expose."""

import io
import re
from contextlib import redirect_stdout

import pytest

from loadbay.catalog import jobs
from loadbay.operators import sizing
from loadbay.operators.commands import parse_lines, with_subject
from loadbay.operators.labels import resolve_label_actions
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse


@pytest.fixture
def plan(spark, sample, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(job_name):
        jobs()[job_name](spark, sample).explain()
        return capsys.readouterr().out

    return explain


def find_table_scan(table, plan_text):
    return next(line for line in plan_text.splitlines() if f"/{table}.parquet" in line)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    scan = find_table_scan("cartons", plan("shipment_stats"))
    assert (
        "EqualTo(inbound_outbound_indicator,O)" in scan and "tracking_nbr" not in scan
    )
    assert "EqualTo(tran_code,003)" in find_table_scan(
        "dock_scans", plan("trailer_close_dates")
    )
    assert "xml_body" not in find_table_scan(
        "asn_messages", plan("asn_reference_backfill")
    )


def test_shipment_stats_broadcasts_only_item_table(plan):
    plan_text = plan("shipment_stats")
    assert plan_text.count("BroadcastExchange") == 1
    assert (
        "item_bom"
        in re.search(r"FileScan.*", plan_text.partition("BroadcastExchange")[2])[0]
    )


def test_carton_label_text_avoids_sort_merge_join(plan):
    assert "SortMergeJoin" not in plan("carton_label_text")


def get_shuffled_columns(df):
    """Return the input columns of all shuffle exchanges, whether key-based or round-robin."""
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", _get_full_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def _get_full_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", ["asn_message_totals", "load_reconciliation"])
def test_xml_is_parsed_once_and_shuffled_only_for_one_small_file(
    spark, large, name, monkeypatch
):
    xml_columns = {"xml_body", "message"}
    assert xml_columns & get_shuffled_columns(jobs()[name](spark, large))
    monkeypatch.setattr(sizing, "BYTES_PER_SCAN_TASK", 1)
    assert _get_full_plan(jobs()[name](spark, large)).count(") ArrowEvalPython") == 1
    assert not xml_columns & get_shuffled_columns(jobs()[name](spark, large))


def test_unreferenced_cartons_are_filtered_before_shuffle(spark, sample, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = Warehouse(spark, sample)
    commands = materialize(parse_lines(tables.feed).limit(5))
    prints = commands.selectExpr("feed_id", "command_value AS carton_number")
    for df in (
        with_subject(commands, tables.cartons, tables.shipments),
        resolve_label_actions(
            prints, tables.cartons, tables.docs, tables.facilities, tables.setup
        ),
    ):
        plan_text = df._jdf.queryExecution().executedPlan().toString()
        plan_above_scan = re.split(r"FileScan parquet \[[^]]*\btc_lpn_id#", plan_text)[
            0
        ]
        assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
