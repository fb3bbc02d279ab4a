"""Detect inactive shipments with timers, since inactivity produces no input rows.

Two streaming queries run in sequence. The first pre-aggregates incoming scans to one span per
shipment and four-hour window and writes them to the store as signals, which avoids hot keys
downstream. The second passes the signals to `InactivityProcessor` via `transformWithState`.

The second query's event time is not the scan time but the clock of the run that wrote the signal,
offset far into the future, with a watermark delay equal to that offset. The watermark therefore
matches the clock and fires the timers, and no signal is ever dropped as late.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import (
    DEFAULT_AS_OF,
    from_micros,
    timestamp_literal,
    to_micros,
)
from loadbay.operators import history
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.shipments import (
    SHIPMENT,
    TRAILER_SCAN,
    invoice_records,
    get_trailer_scans,
)
from loadbay.sources.schemas import DOCK_SCANS, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse
from loadbay.streaming.quiet_spells import EVENT_SCHEMA, InactivityProcessor
from loadbay.streaming.runner import run_stream

_INACTIVITY_GAP_MICROS = timedelta(hours=history.STALE_HOURS) // timedelta(
    microseconds=1
)
_DAYS_AHEAD = 36500
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}

SIGNALS = Table(
    "quiet_signals",
    (),
    """tc_shipment_id string, version bigint, reason string, first bigint, last bigint,
    clock bigint""",
)

WATCHED_SHIPMENTS = Table(
    "watched_shipments",
    (SHIPMENT,),
    """tc_shipment_id string, reason string, last_updated_dttm timestamp_ntz,
    created_dttm timestamp_ntz""",
)

DUE_REFRESHES = Table(
    "due_refreshes",
    (SHIPMENT, "quiet_since"),
    """tc_shipment_id string, quiet_since timestamp_ntz, due_at timestamp_ntz,
    resumed_at timestamp_ntz, reason string""",
)

# Change log of DUE_REFRESHES for downstream consumers: 'due', 'resumed' or 'withdrawn'.
REFRESH_EVENTS = Table(
    "refresh_events",
    ("batch", SHIPMENT, "quiet_since"),
    f"batch bigint, event string, reported_at timestamp_ntz, {DUE_REFRESHES.ddl}",
)


def quiet_shipment_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Report once when an open or uninvoiced shipment has had no update for over four hours.

    Processes the available scans and advances the clock to `as_of`, monotonically and at
    millisecond precision. Updates are the history row's last update and any later dock scans.
    Returns the current reports, with `resumed_at` set if activity has resumed; a late scan can
    withdraw a report. Once a shipment is refreshed, invoiced or closed, its earlier reports are
    final.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)

    def append_signals(signals_df: DataFrame) -> None:
        timestamped_df = signals_df.selectExpr(
            "*", f"{to_micros(timestamp_literal(as_of))} AS clock"
        )
        aligned_df = SIGNALS.empty(spark).unionByName(
            timestamped_df, allowMissingColumns=True
        )
        SIGNALS.conform(aligned_df).write.mode("append").parquet(
            _get_signals_path(warehouse)
        )

    def write_scan_signals(scans_df: DataFrame, _: str) -> None:
        append_signals(_aggregate_scan_spans(scans_df, watched_df))

    with warehouse.lock("quiet_shipments"):
        watched_table = warehouse.stored(WATCHED_SHIPMENTS)
        watched_df = materialize(_get_watched_shipments(warehouse))
        changes_df = materialize(
            _diff_watched_shipments(watched_df, watched_table.read())
        )
        append_signals(
            _build_watch_signals(
                warehouse, changes_df, len(watched_table.commits()) + 1
            )
        )
        watched_table.merge(changes_df, delete_when="reason IS NULL")

        scans_df = warehouse.arriving(DOCK_SCANS).where(TRAILER_SCAN)
        run_stream(warehouse, "quiet_scans", scans_df, write_scan_signals, None)
        _run_timers(warehouse, as_of)
    return warehouse.read(DUE_REFRESHES)


def _get_watched_shipments(warehouse: Warehouse) -> DataFrame:
    joined_df = history.join_history_with_shipments(
        warehouse.history, warehouse.shipments, "created_dttm"
    )
    flagged_df = history.with_invoice_flag(
        joined_df, invoice_records(warehouse.cartons)
    )
    return flagged_df.selectExpr(
        SHIPMENT,
        f"{history.REFRESH_REASON} AS reason",
        "last_updated_dttm",
        "live_created_dttm AS created_dttm",
    ).where("reason IS NOT NULL AND last_updated_dttm IS NOT NULL")


def _diff_watched_shipments(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return new and changed watched shipments, plus removed ones with a null `reason`."""
    removed_df = previous_df.join(current_df, SHIPMENT, "left_anti").select(SHIPMENT)
    return current_df.subtract(previous_df).unionByName(
        removed_df, allowMissingColumns=True
    )


def _build_watch_signals(
    warehouse: Warehouse, changes_df: DataFrame, version: int
) -> DataFrame:
    """Build signals for the changes, their backfilled scans and a heartbeat to advance the clock."""
    signals_df = changes_df.selectExpr(
        SHIPMENT,
        f"{version} AS version",
        "reason",
        f"{to_micros('last_updated_dttm')} AS first",
    )
    if version > 1 and (
        since := changes_df.selectExpr("min(last_updated_dttm)").first()[0]
    ):
        backfill_df = _aggregate_scan_spans(
            warehouse.scans.where(f"mod_date_time > {timestamp_literal(since)}"),
            changes_df,
        )
        signals_df = signals_df.unionByName(backfill_df, allowMissingColumns=True)
    heartbeat_df = warehouse.spark.sql(f"SELECT '' AS {SHIPMENT}, {version} AS version")
    return signals_df.unionByName(heartbeat_df, allowMissingColumns=True)


def _aggregate_scan_spans(scans_df: DataFrame, watched_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` scan time per shipment and tumbling window.

    The window length equals the inactivity threshold, so no window can contain a reportable gap.
    """
    windowed_df = get_trailer_scans(scans_df, watched_df, "true").selectExpr(
        SHIPMENT,
        f"{to_micros('mod_date_time')} AS at",
        f"at - pmod(at, {_INACTIVITY_GAP_MICROS}) AS stretch",
    )
    return aggregate_by_key(
        windowed_df, [SHIPMENT, "stretch"], "min(at) AS first", "max(at) AS last"
    )


def _run_timers(warehouse: Warehouse, as_of: datetime) -> None:
    def write_events(batch_df: DataFrame, batch_label: str) -> None:
        # State only advances if the batch is computed, so materialize it even on a no-op replay.
        events_df = materialize(batch_df).selectExpr(
            "* EXCEPT (quiet_since, resumed_at)",
            f"{batch_label.rpartition('_')[2]} AS batch",
            f"{timestamp_literal(as_of)} AS reported_at",
            f"{from_micros(f'quiet_since + {_INACTIVITY_GAP_MICROS}')} AS due_at",
            *(
                f"{from_micros(column)} AS {column}"
                for column in ("quiet_since", "resumed_at")
            ),
        )
        warehouse.stored(REFRESH_EVENTS).append(events_df, batch_label)
        warehouse.stored(DUE_REFRESHES).merge(
            events_df, batch_label, delete_when="event = 'withdrawn'"
        )

    offset_micros = timedelta(days=_DAYS_AHEAD) // timedelta(microseconds=1)
    # Read all pending signals in one batch so the watermark cannot advance ahead of a run's scans.
    events_df = (
        _clone_session_with_state_store(warehouse.spark)
        .readStream.schema(SIGNALS.ddl)
        .parquet(_get_signals_path(warehouse))
        .selectExpr("*", f"timestamp_micros(clock + {offset_micros}) AS ahead")
        .withWatermark("ahead", f"{_DAYS_AHEAD} days")
        .groupBy(SHIPMENT)
        .transformWithState(
            InactivityProcessor(_INACTIVITY_GAP_MICROS),
            EVENT_SCHEMA,
            "append",
            "EventTime",
        )
    )
    run_stream(warehouse, "quiet_spells", events_df, write_events, None)


def _clone_session_with_state_store(spark: SparkSession) -> SparkSession:
    """Clone the session with the state store that timers require, leaving the original unchanged."""
    session = spark.newSession()
    # A builder can also set core configs, such as the checkpoint directory, on a running session.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in (
        spark.conf.getAll | _STATE_STORE_CONF
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _get_signals_path(warehouse: Warehouse) -> str:
    return f"{warehouse.store_dir}/{SIGNALS.name}"
