import os
import time

import pytest

from loadbay.sources import locks
from loadbay.sources import stored as stored_module
from loadbay.sources.folders import Folder
from loadbay.sources.schemas import ASN_MESSAGES, CARTONS, LABEL_DOCS, Table
from loadbay.sources.scratch import CHECKPOINT_DIR, materialize, scratch_scope
from loadbay.sources.stored import StoredTable
from loadbay.sources.warehouse import Warehouse
from tests.support.results import values
from tests.support.stops import stopped_before_committing

NOTES_TABLE = Table("notes", ("id",), "id bigint, text string")


@pytest.fixture
def rows(spark):
    return lambda values_sql: spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS notes(id, text)"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    return StoredTable(
        spark, NOTES_TABLE, f"{tmp_path}/notes", lambda: rows("(1, 'a'), (2, 'b')")
    )


def test_writes_are_applied_in_order(table, rows):
    table.append(rows("(3, 'c')"))
    table.merge(
        rows("(1, 'A'), (2, NULL), (3, 'C'), (4, 'd')"), delete_when="text IS NULL"
    )
    table.add_new(rows("(2, 'back'), (4, 'ignored')"))
    assert values(table.read()) == [(1, "A"), (2, "back"), (3, "C"), (4, "d")]
    table.merge(rows("(4, NULL)"), delete_when="true")
    assert values(table.read()) == [(1, "A"), (2, "back"), (3, "C")]


def test_replace_overwrites_all_rows_but_preserves_earlier_snapshots(table, rows):
    snapshot_df = table.read()
    table.replace(rows("(9, 'z')"))
    table.replace(rows("(9, 'z')").where("false"))
    assert values(table.read()) == []
    assert values(snapshot_df) == [(1, "a"), (2, "b")]


def test_labelled_write_is_idempotent(table, rows):
    table.merge(rows("(1, 'first')"), "batch_1")
    assert values(table.merge(rows("(1, 'replay')"), "batch_1")) == [(1, "first")]
    assert values(table.read()) == [(1, "first"), (2, "b")]


def test_uncommitted_write_leaves_table_unchanged(table, rows, tmp_path):
    with stopped_before_committing(tmp_path, NOTES_TABLE):
        table.replace(rows("(9, 'z')"), "run")
    assert values(table.read()) == [(1, "a"), (2, "b")]
    assert table.labelled("run") is None


def test_write_without_new_rows_leaves_no_new_directory(table, rows, tmp_path):
    table.add_new(rows("(3, 'c')"))
    entries_before = os.listdir(tmp_path / "notes")
    table.add_new(rows("(3, 'c')"))
    assert os.listdir(tmp_path / "notes") == entries_before


def test_tiered_compaction_merges_commits_and_preserves_labels(
    table, rows, monkeypatch
):
    monkeypatch.setattr(stored_module, "COMMITS_PER_BUNDLE", 3)
    table.merge(rows("(1, 'A'), (2, NULL)"), "early", delete_when="text IS NULL")
    for row_id in range(3, 11):
        table.merge(rows(f"({row_id}, 'new'), (0, '{row_id}')"))
    assert values(table.read()) == [
        (0, "10"),
        (1, "A"),
        *((n, "new") for n in range(3, 11)),
    ]
    assert len({os.path.dirname(path) for path in table.read().inputFiles()}) == 1
    assert table.labelled("early") is not None


@pytest.mark.parametrize(
    "declared", [ASN_MESSAGES, CARTONS, LABEL_DOCS], ids=lambda t: t.name
)
def test_compacted_table_still_reads_new_export_rows(spark, export, store, declared):
    (key,) = declared.key
    export.add(**{declared.name: [{key: 1}, {key: 2}]})
    table = Warehouse(spark, export, store).stored(declared)
    table.merge(table.read().where(f"{key} = 1"), delete_when="true")
    table.merge(table.read().replace(2, 3, key))
    table.compact()
    export.add(**{declared.name: [{key: 4}]})
    assert values(table.read(), key) == [2, 3, 4]


def test_late_rows_do_not_scan_unrelated_day_partitions(spark, tmp_path):
    ledger = Table("ledger", ("id",), "id bigint, at timestamp_ntz", dated_by="at")
    table = StoredTable(spark, ledger, f"{tmp_path}/ledger")
    time_expr = "IF(id = 0, NULL, TIMESTAMP_NTZ '2024-06-01' + make_dt_interval(0, int(id))) AS at"
    month_df = spark.range(720).selectExpr("id", time_expr)
    table.append(month_df.where("id != 718"))
    for path in tmp_path.glob("ledger/*/day=2024-06-*/*.parquet"):
        if path.parent.name[-2:] not in ("01", "02", "30"):
            path.write_bytes(b"deliberately broken, to prove that it is not opened")
    batch_df = month_df.where("id IN (0, 24, 718, 719)")
    assert values(table.unseen(batch_df), "id") == [718]
    assert {23, 25} <= set(
        values(table.around(batch_df.where("id = 24"), "INTERVAL 1 HOUR"), "id")
    )


def test_folder_refuses_to_delete_unmanaged_entries(spark, tmp_path):
    (tmp_path / "theirs").touch()
    with pytest.raises(ValueError):
        Folder(spark, tmp_path).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_lock_rejects_second_job_until_released(spark, tmp_path):
    with locks.exclusive(Folder(spark, tmp_path)):
        with pytest.raises(locks.LockBusyError), locks.exclusive(
            Folder(spark, tmp_path)
        ):
            pass
    with locks.exclusive(Folder(spark, tmp_path)):
        pass


def test_lock_lease_is_renewed_for_long_running_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(locks, "LEASE_SECONDS", 4)
    with locks.exclusive(Folder(spark, tmp_path)):
        time.sleep(5)
        with pytest.raises(locks.LockBusyError), locks.exclusive(
            Folder(spark, tmp_path)
        ):
            pass


def test_stale_lock_expires(spark, tmp_path):
    (tmp_path / "claim-dead").touch()
    stale_time = time.time() - 2 * locks.LEASE_SECONDS
    os.utime(tmp_path / "claim-dead", (stale_time, stale_time))
    with locks.exclusive(Folder(spark, tmp_path)):
        pass


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path
    assert not os.path.exists(path.removeprefix("file:"))
