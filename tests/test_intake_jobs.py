import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadbay.plans.commands import intake, printers
from loadbay.plans.notices.intake import NOTICE_LINES, asn_lines, asn_reference_backfill
from loadbay.plans.notices.readings import NOTICE_READINGS
from loadbay.plans.pending import PENDING_COMMANDS
from loadbay.plans.setup import housekeeping
from loadbay.sources.problems import ERRORS, QUARANTINE
from loadbay.sources.schemas import CARTONS, SETUP_CODES
from loadbay.sources.warehouse import SchemaMismatchError, Warehouse
from tests.expected import compute_expected_rows
from tests.support.feeds import commands
from tests.support.results import assert_same_rows, collect_records, stored, values


def partitions(store, table):
    return {path.name for path in Path(store, table.name).glob("*/*=*")}


def test_log_ingest_is_incremental_and_partitioned_by_day(
    spark, export, store, tmp_path
):
    log_path = tmp_path / "logs" / "dock.log"
    log_path.parent.mkdir()
    line = "20240601_0900 : Printer|7|Q1|\n"
    log_path.write_text(line * 2 + " : \n20240602_0900 : Reboot|7|Q1|\n")
    intake.command_log_ingest(spark, export, store, logs_dir=str(log_path.parent))
    log_path.write_text(log_path.read_text() + line + "20240603_0900 : Printer|8|Q1|\n")
    intake.command_log_ingest(spark, export, store, logs_dir=str(log_path.parent))
    assert values(stored(spark, export, store, intake.COMMANDS), "command_value") == [
        *"7778"
    ]
    assert partitions(store, intake.COMMANDS) == {
        "command_day=2024-06-01",
        "command_day=2024-06-03",
    }
    assert values(stored(spark, export, store, QUARANTINE), "reason", "raw_text") == [
        ("short", " : "),
        ("unknown", "20240602_0900 : Reboot|7|Q1|"),
    ]


def test_print_files_become_log_lines_or_pass_through_byte_for_byte(
    spark, export, store, tmp_path
):
    queue_dir = tmp_path / "spool" / "DOCK1"
    queue_dir.mkdir(parents=True)
    label_bytes = b"^XA\r\n\xff\x00^XZ\n"
    (queue_dir / "a").write_bytes(b"^FX|PPK_Label_2x4|77|^FS\n" + label_bytes)
    (queue_dir / "b").write_bytes(label_bytes)
    for _ in range(2):
        intake.spool_file_routing(spark, export, store, spool_dir=str(queue_dir.parent))
    passthrough_df = stored(spark, export, store, intake.PASSTHROUGH_FILES)
    assert values(passthrough_df, "queue", "content") == [("DOCK1", label_bytes)]
    (line,) = values(spark.read.text(f"{store}/{intake.COMMAND_LOG}/*"))
    assert line.endswith(" : Printer|77|DOCK1|")
    ingested_df = intake.command_log_ingest(
        spark, export, logs_dir=f"{store}/{intake.COMMAND_LOG}"
    )
    assert values(ingested_df, "command_value", "printer") == [("77", "DOCK1")]


def test_spool_routing_passes_empty_files_and_reports_hidden_files(
    spark, export, store, tmp_path
):
    queue_dir = tmp_path / "spool" / "DOCK 1"
    queue_dir.mkdir(parents=True)
    for name, content in {"a": b"^XA", "empty": b"", "_b": b"^XA"}.items():
        (queue_dir / name).write_bytes(content)
    intake.spool_file_routing(spark, export, store, spool_dir=str(queue_dir.parent))
    passthrough_df = stored(spark, export, store, intake.PASSTHROUGH_FILES)
    assert values(passthrough_df, "source_name", "content") == [
        ("DOCK 1", b""),
        ("DOCK 1", b"^XA"),
    ]
    assert values(stored(spark, export, store, ERRORS), "subject_id") == ["DOCK 1/_b"]


def test_log_rotation_does_not_drop_commands(spark, export, store, tmp_path):
    (tmp_path / "logs").mkdir()
    for day in ("01", "02"):
        lines = f"202406{day}_0900 : Printer|7|Q1|\nPrinter|8|Q1|\n"
        (tmp_path / "logs/dock.log").write_text(lines)
        intake.command_log_ingest(spark, export, store, logs_dir=str(tmp_path / "logs"))
    assert values(stored(spark, export, store, intake.COMMANDS), "command_value") == [
        *"7788"
    ]


def test_distinct_commands_with_same_id_are_not_deduplicated(spark, export, store):
    for line in ("Printer|7|Q1|", "Printer|8|Q1|"):
        export.add(command_feed=commands(line))
        intake.command_log_ingest(spark, export, store)
    assert values(stored(spark, export, store, intake.COMMANDS), "command_value") == [
        *"78"
    ]


def test_each_printer_has_a_distinct_queue_partition(spark, export, store):
    names = ["dock.1", "dock.2", "dock 1", "dock+1", "..", "é" * 200, "é" * 200 + "2"]
    export.add(command_feed=commands(*(f"Printer|7|{name}|" for name in names)))
    printers.print_label_job(spark, export, store)
    assert len(partitions(store, printers.PRINT_ORDERS)) == len(names)


def test_each_print_command_creates_one_print_order_or_pending_command(
    spark, awkward, store
):
    for _ in range(2):
        printers.print_label_job(spark, awkward, store)
    types = {
        "create": "CreateShipUnit",
        "upgrade": "UpgradeShipUnit",
        "get_label": "GetShipUnitLabel",
    }
    outcomes = compute_expected_rows("print_outcomes", awkward)
    columns = ("feed_id", "printer", "label_url", "label_text")
    orders = [
        {c: row[c] for c in columns}
        for row in outcomes
        if row["label_action"] not in types
    ]
    assert_same_rows(
        stored(spark, awkward, store, printers.PRINT_ORDERS).select(*columns), orders
    )
    queues = partitions(store, printers.PRINT_ORDERS)
    assert queues > {"queue=Q1", "queue=Q2", "queue=Q3"}
    assert len(queues) == len({row["printer"] for row in orders})
    assert values(stored(spark, awkward, store, PENDING_COMMANDS), "command") == sorted(
        f"{types[row['label_action']]}|{row['carton_number']}|{row['printer']}|"
        for row in outcomes
        if row["label_action"] in types
    )


def test_reference_backfill_is_idempotent_and_filters_by_message_id(
    spark, awkward, store
):
    expected = compute_expected_rows("asn_reference_backfill", awkward)
    filled_row = next(row for row in expected if row["outcome"] == "filled")
    assert collect_records(
        asn_reference_backfill(
            spark, awkward, store, message_ids=[filled_row["message_id"]]
        )
    ) == [filled_row]
    for _ in range(2):
        asn_reference_backfill(spark, awkward, store)
    assert len(Warehouse(spark, awkward, store).stored(NOTICE_READINGS).commits()) == 2
    error_ids = [row["message_id"] for row in expected if row["outcome"] == "error"]
    assert values(stored(spark, awkward, store, QUARANTINE), "row_id") == error_ids


def test_asn_lines_partitions_by_type_and_quarantines_malformed_xml(
    spark, awkward, store
):
    asn_lines(spark, awkward, store)
    assert partitions(store, NOTICE_LINES) == {
        "msg_type=LPNLevelASN",
        "msg_type=POLevelASN",
    }
    totals = compute_expected_rows("asn_message_totals", awkward)
    malformed_ids = [
        row["message_id"] for row in totals if row["status"] == "malformed"
    ]
    assert values(stored(spark, awkward, store, QUARANTINE), "row_id") == malformed_ids


def test_export_ingest_overwrites_previous_load_and_retains_invalid_rows(
    spark, export, store
):
    export.add(
        cartons=[{"lpn_id": 1, "tc_lpn_id": "A", "inbound_outbound_indicator": ""}]
    )
    housekeeping.warehouse_export_ingest(spark, export, store)
    export.add(cartons=[{"lpn_id": 2, "tc_lpn_id": "A"}])
    housekeeping.warehouse_export_ingest(spark, export, store)
    cartons_df = stored(spark, export, store, CARTONS)
    assert values(cartons_df, "lpn_id", "inbound_outbound_indicator") == [
        (1, None),
        (2, None),
    ]
    failures = values(stored(spark, export, store, housekeeping.INGEST_ERRORS))
    assert failures == [
        ("carton_number", "2"),
        ("carton_store", "1"),
        ("carton_store", "2"),
    ]


def test_export_ingest_writes_nothing_on_schema_mismatch(spark, export, store):
    pq.write_table(
        pa.table({"surprise": [1]}), export.folder / "item_bom.parquet" / "odd.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="surprise"):
        housekeeping.warehouse_export_ingest(spark, export, store)
    assert not os.path.exists(store)


def test_new_store_setup_is_idempotent_and_requires_fix_id(spark, export, store):
    store_fields = {"facility_id": 1, "facility_type_bits": 64, "is_operational": 1}
    export.add(
        facilities=[
            {"facility_alias_id": alias, **store_fields} for alias in ("0001", "0002")
        ],
        setup_codes=[{"setup_id": 70, "code_type": "PARTNER"}],
    )
    assert (
        collect_records(housekeeping.new_store_setup(spark, export, store, fix_id=0))
        == []
    )
    housekeeping.new_store_setup(spark, export, store, fix_id=5, store_number="0002")
    housekeeping.new_store_setup(spark, export, store, fix_id=6)
    assert (
        collect_records(housekeeping.new_store_setup(spark, export, store, fix_id=7))
        == []
    )
    audit_df = stored(spark, export, store, housekeeping.SETUP_AUDIT)
    assert values(audit_df, "fix_id", "code_value") == [
        (5, "80002"),
        (5, "Store 0002"),
        (6, "80001"),
        (6, "Store 0001"),
    ]
    ids = values(stored(spark, export, store, SETUP_CODES), "setup_id")
    assert ids[0] == 70 and len(set(ids)) == len(ids) == 5
