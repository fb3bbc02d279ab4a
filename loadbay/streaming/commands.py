"""Streaming jobs that dispatch, deduplicate and count commands from the command feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import truncate_to_minute
from loadbay.operators import printing
from loadbay.operators.commands import parse_lines, get_print_commands, with_subject
from loadbay.operators.grouping import aggregate_by_key
from loadbay.plans.pending import COMMAND_QUEUES
from loadbay.plans.together import run_concurrently
from loadbay.sources import text_files
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import COMMAND_FEED, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse, create_stream_reader
from loadbay.streaming.runner import (
    deduplicate_across_batches,
    merge_aggregates,
    run_stream,
)

# Separate streams dispatch the feed and the text logs, and share a lock on the queues.
DISPATCH_LOCK_TIMEOUT_SECONDS = 3600

UNIQUE_COMMANDS = Table(
    "unique_commands",
    ("command_minute", "command_type", "command_value", "printer"),
    """command_minute timestamp_ntz, command_type string, command_value string, printer string,
    feed_id bigint""",
    dated_by="command_minute",
)

COUNTED_COMMANDS = Table(
    "counted_commands",
    ("feed_id",),
    "feed_id bigint, command_type string, command_time timestamp_ntz",
    dated_by="command_time",
)

COMMAND_RATES = Table(
    "command_rates",
    ("window_start", "command_type"),
    "window_start timestamp_ntz, window_end timestamp_ntz, command_type string, commands bigint",
    dated_by="window_start",
)

SEEN_PRINTS = Table(
    "seen_prints",
    ("feed_id",),
    "feed_id bigint, printer string, carton_number string, command_time timestamp_ntz",
    dated_by="command_time",
)

GROUPED_PRINTS = replace(SEEN_PRINTS, name="grouped_prints")

PRINTER_LOAD = Table(
    "printer_load",
    ("window_start", "printer"),
    """printer string, window_start timestamp_ntz, window_end timestamp_ntz, prints bigint,
    distinct_cartons bigint""",
)

PRINTER_SESSIONS = Table(
    "printer_sessions",
    ("session_start", "printer"),
    "printer string, session_start timestamp_ntz, last_print timestamp_ntz, prints bigint",
)


def command_dispatch_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
    logs_dir: str | None = None,
) -> DataFrame:
    """Enqueue each command exactly once by type, flagging whether its carton or shipment is known.

    Reads the command feed, or completed text logs arriving in `logs_dir` if it is set. Lines that
    are too short or unrecognized are quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    queues = warehouse.stored(COMMAND_QUEUES)

    def enqueue(commands: DataFrame, batch_label: str) -> None:
        enriched = with_subject(commands, warehouse.cartons, warehouse.shipments)
        with warehouse.lock("dispatch", DISPATCH_LOCK_TIMEOUT_SECONDS):
            deduplicate_across_batches(queues, enriched, batch_label)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        feed = batch if logs_dir is None else text_files.log_lines_to_feed(batch)
        lines = materialize(parse_lines(feed).distinct())
        run_concurrently(
            spark,
            lambda: enqueue(lines.where("status = 'ok'"), batch_label),
            lambda: quarantine(
                warehouse, COMMAND_FEED, lines.where("status != 'ok'"), "status"
            ),
        )

    if logs_dir is None:
        run_stream(
            warehouse,
            "feed_dispatch",
            warehouse.arriving(COMMAND_FEED),
            process_batch,
            every,
        )
    else:
        logs = text_files.read_log_lines(create_stream_reader(spark), logs_dir)
        run_stream(warehouse, "log_dispatch", logs, process_batch, every)
    return queues.read().drop("started_at")


def command_dedup_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate identical commands from the same minute, regardless of when they arrive.

    Batches are checked against the output table, so there is no streaming state to grow or expire.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    unique_commands = warehouse.stored(UNIQUE_COMMANDS)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        deduplicate_across_batches(
            unique_commands,
            aggregate_by_key(batch, unique_commands.key, "min(feed_id) AS feed_id"),
            batch_label,
        )

    minute_expr = f"coalesce(command_time, {truncate_to_minute('received_dttm')}) AS command_minute"
    stream = (
        parse_lines(warehouse.arriving(COMMAND_FEED))
        .where("status = 'ok'")
        .selectExpr(minute_expr, "command_type", "command_value", "printer", "feed_id")
    )
    run_stream(warehouse, "command_dedup", stream, process_batch, every)
    return unique_commands.read()


def command_rate_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Count commands per minute and type, updating stored counts when late commands arrive."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    seen = warehouse.stored(COUNTED_COMMANDS)
    rates = warehouse.stored(COMMAND_RATES)
    agg_exprs = ("max(window_end) AS window_end", "sum(commands) AS commands")

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        increments = deduplicate_across_batches(
            seen, batch.distinct(), batch_label
        ).selectExpr(
            "command_time AS window_start",
            "command_time + INTERVAL 1 MINUTE AS window_end",
            "command_type",
            "1L AS commands",
        )
        merge_aggregates(
            rates,
            aggregate_by_key(increments, rates.key, *agg_exprs),
            agg_exprs,
            batch_label,
        )

    lines = parse_lines(warehouse.arriving(COMMAND_FEED))
    timestamped = lines.where("status = 'ok' AND command_time IS NOT NULL")
    run_stream(
        warehouse,
        "command_counts",
        timestamped.select(COUNTED_COMMANDS.columns),
        process_batch,
        every,
    )
    return rates.read()


def printer_load_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Count prints and distinct cartons per printer over a 15-minute sliding window.

    Exact distinct counts are not additive, so the windows affected by a batch are recomputed.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    seen = warehouse.stored(SEEN_PRINTS)
    printer_load = warehouse.stored(PRINTER_LOAD)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        new_prints = deduplicate_across_batches(
            seen, _get_timestamped_prints(batch), batch_label
        )
        if printer_load.is_new():
            printer_load.merge(
                printing.compute_sliding_window_load(new_prints), batch_label
            )
        else:
            prints_in_range = seen.around(
                new_prints, f"INTERVAL {printing.LOAD_WINDOW}"
            )
            printer_load.merge(
                printing.compute_sliding_window_load(
                    prints_in_range, touched_by=new_prints
                ),
                batch_label,
            )

    run_stream(
        warehouse,
        "printer_load",
        warehouse.arriving(COMMAND_FEED),
        process_batch,
        every,
    )
    return printer_load.read()


def printer_sessions_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Sessionize print commands per printer; a late command can merge two sessions."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    seen = warehouse.stored(GROUPED_PRINTS)
    sessions = warehouse.stored(PRINTER_SESSIONS)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        new_prints = deduplicate_across_batches(
            seen, _get_timestamped_prints(batch), batch_label
        )
        changes = printing.compute_session_changes(sessions.read(), new_prints)
        sessions.merge(changes, batch_label, delete_when="prints IS NULL")

    run_stream(
        warehouse,
        "printer_bursts",
        warehouse.arriving(COMMAND_FEED),
        process_batch,
        every,
    )
    return sessions.read()


def _get_timestamped_prints(feed: DataFrame) -> DataFrame:
    return get_print_commands(feed).where("command_time IS NOT NULL")
