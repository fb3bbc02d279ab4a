from datetime import datetime

import pytest

from loadbay import cli
from loadbay.plans.pending import PENDING_COMMANDS
from tests.support.results import stored, values


def test_job_runs_with_options_and_writes_output(spark, export, store, tmp_path):
    export.add(shipment_history=[{"tc_shipment_id": "S1", "shipment_status": 80}])
    output_path = str(tmp_path / "result")
    options = [
        "--store-dir",
        store,
        "--as-of",
        "2025-01-02 03:04",
        "--also",
        "S1",
        "S2",
    ]
    cli.main(["invoice_sweep", str(export), *options, "--output", output_path])
    assert values(spark.read.parquet(output_path), "file_name") == ["S1_202501020304"]
    assert stored(spark, export, store, PENDING_COMMANDS).count() == 1


def test_options_are_parsed_as_job_parameter_types():
    argv = ["history_maintenance_pass", "in", "--as-of", "2025-01-02", "--strict"]
    args = cli.parser().parse_args(argv)
    assert (args.as_of, args.strict, args.shipments) == (
        datetime(2025, 1, 2),
        True,
        None,
    )
    args = cli.parser().parse_args(
        ["asn_reference_backfill", "in", "--message-ids", "1", "2"]
    )
    assert args.message_ids == [1, 2]


def test_scheduled_job_requires_as_of():
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["nightly_close_out", "in"])
