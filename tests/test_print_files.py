"""Test exactly-once processing of print files in a watched spool directory."""

from unittest.mock import Mock

from loadbay.plans.carrier.applying import apply_create_responses
from loadbay.plans.commands.intake import (
    COMMAND_LOG,
    PASSTHROUGH_FILES,
    spool_file_routing,
)
from loadbay.plans.commands.printers import PRINT_ORDERS, WAITING_PRINTS
from loadbay.plans.pending import PENDING_COMMANDS
from loadbay.sources import text_files
from loadbay.sources.folders import Folder
from loadbay.sources.problems import QUARANTINE
from loadbay.streaming.print_files import HEADED_FILES, print_file_stream
from tests.support.dock import make_create_response
from tests.support.results import collect_records, stored, values
from tests.support.stops import corrupt_files, stopped_before_committing

# Synthetic printer markup containing non-text bytes.
LABEL_BYTES = b"^XA\r\n\xff\x00^XZ\n"


def spool(folder, **files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / f"{name}.prn").write_bytes(content)


def make_label_with_header(carton_number: bytes) -> bytes:
    return b"^FX|PPK_Label_2x4|%s|^FS\n" % carton_number + LABEL_BYTES


def test_files_are_processed_exactly_once_across_restarts(
    spark, dock, store, tmp_path, configure
):
    def read_values(table, *columns):
        return values(stored(spark, dock, store, table), *columns)

    def run_stream():
        return print_file_stream(spark, dock, store, spool_dir=str(tmp_path / "spool"))

    configure("spark.sql.streaming.fileSource.log.compactInterval", 2)
    queue_dir = tmp_path / "spool" / "DOCK 1+é"
    spool(
        queue_dir,
        a=make_label_with_header(b"A"),
        unknown=make_label_with_header(b"X"),
        cut=make_label_with_header(b"\x03"),
    )
    spool(queue_dir, plain=LABEL_BYTES, _unfinished=b"^")
    with stopped_before_committing(store, HEADED_FILES):
        run_stream()
    assert values(run_stream(), "route", "label_action") == [
        ("command", "create"),
        ("command", "error_label"),
        ("passthrough", None),
        ("refused", None),
    ]
    assert read_values(PENDING_COMMANDS, "command") == ["CreateShipUnit|A|DOCK 1+é|"]
    assert read_values(QUARANTINE, "reason") == ["short"]
    assert "Ship via returned as ERRR" in read_values(PRINT_ORDERS, "label_text")[0]

    corrupt_files(queue_dir, "*.prn")
    apply_create_responses(
        spark, dock.add(carrier_messages=[make_create_response(1, "A", 0)]), store
    )
    spool(queue_dir, again=make_label_with_header(b"A"), empty=b"")
    assert values(run_stream().where("carton_number = 'A'"), "label_action") == [
        "create",
        "fetch",
    ]
    assert read_values(PRINT_ORDERS, "label_url") == [None, "http://l/A", "http://l/A"]
    passthrough_files = read_values(PASSTHROUGH_FILES, "source_name", "content")
    assert passthrough_files == [(queue_dir.name, b""), (queue_dir.name, LABEL_BYTES)]
    assert collect_records(stored(spark, dock, store, WAITING_PRINTS)) == []
    assert spark.read.text(f"{store}/{COMMAND_LOG}/*").count() == 4


def test_streaming_and_batch_jobs_assign_same_file_ids(spark, export, store, tmp_path):
    spool(tmp_path / "spool/Q1", plain=LABEL_BYTES, empty=b"")
    jobs = spool_file_routing, print_file_stream
    results = [job(spark, export, store, spool_dir=f"{tmp_path}/spool") for job in jobs]
    ids = [values(result, "feed_id") for result in results]
    assert ids[0] == ids[1] and len(ids[0]) == 2


def test_directory_listing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    spool(
        tmp_path / "Q1", **{f"{prefix}{n}": b"" for prefix in "f_" for n in range(500)}
    )
    files = text_files.read_whole_files(spark.read, str(tmp_path))
    client = spark._jvm._gateway_client
    monkeypatch.setattr(
        client, "send_command", send_spy := Mock(wraps=client.send_command)
    )
    assert (
        text_files.list_file_uris(files).count()
        == len(Folder(spark, tmp_path).hidden())
        == 500
    )
    assert sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list) < 100
