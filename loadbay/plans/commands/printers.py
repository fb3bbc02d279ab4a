"""Label printing jobs and printer activity reports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions.text import encode_folder_name
from loadbay.functions.times import DEFAULT_AS_OF
from loadbay.operators import labels, printing
from loadbay.operators.commands import (
    STARTED_AT,
    get_accepted_commands,
    get_print_commands,
)
from loadbay.operators.outcomes import resolve_print_outcomes
from loadbay.operators.responses import parse_carton_responses, label_answers
from loadbay.plans.pending import queue_commands
from loadbay.plans.together import run_concurrently
from loadbay.sources.schemas import Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

PRINTING_LOCK = "printing"
PRINTING_LOCK_TIMEOUT_SECONDS = 3600

# Origin recorded on the follow-up commands queued for prints.
PRINT_ORIGIN = "print_label_job"

PRINT_ORDERS = Table(
    "print_orders",
    ("feed_id",),
    """feed_id bigint, printer string, carton_number string, label_action string,
    label_url string, label_text string, queue string""",
    partition_by="queue",
    many_partitions=True,
)

# Prints already consumed that have no order yet because their follow-up has not returned a label.
WAITING_PRINTS = Table(
    "waiting_prints",
    ("feed_id",),
    "feed_id bigint, carton_number string, printer string, started_at timestamp_ntz",
)


def print_label_job(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Determine the label to print, or the carrier request needed first, for each print command.

    A command that can be fulfilled gets one print order with the label URL or an error label.
    Otherwise, it queues a create, upgrade or get-label command and is fulfilled by a later run.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    return process_prints(warehouse, _get_feed_prints(warehouse)).drop(
        "started_at", "label"
    )


def print_outcomes(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Preview the outcome of each print command without writing anything.

    The outcome is a label URL, an error label, or nothing if the print is still `waiting`. A
    follow-up that returns no label within ten minutes prints error code 1 for an upgrade, 4 for a
    create and 5 for a get-label request. All prints are evaluated against the current tables.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    responses = parse_carton_responses(warehouse.messages)
    responses = responses.unionByName(label_answers(warehouse.label_answers)).drop(
        "raw_text"
    )
    actions, responses = run_concurrently(
        spark,
        lambda: decide_prints(warehouse, _get_feed_prints(warehouse)),
        partial(materialize, responses),
    )
    outcomes = labels.with_error_label(
        resolve_print_outcomes(actions, responses, as_of)
    )
    preview_df = outcomes.withColumn(
        "label_text", F.expr("IF(waiting, NULL, label_text)")
    )
    return preview_df.drop("started_at", "cancelled")


def top_reprinted_cartons(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    places: int = 10,
) -> DataFrame:
    """Rank each printer's most reprinted cartons and return the top `places` ranks."""
    feed = Warehouse(spark, export_dir, store_dir).feed
    return printing.get_top_reprinted_cartons(get_print_commands(feed), places)


def approx_printed_cartons(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct cartons each printer labelled, per day and overall."""
    return printing.distinct_cartons(
        get_print_commands(Warehouse(spark, export_dir, store_dir).feed)
    )


def late_print_audit(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find labels printed after their carton's trailer was closed, and when it closed again."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    return printing.find_late_prints(
        get_print_commands(warehouse.feed),
        warehouse.cartons,
        warehouse.shipments,
        warehouse.scans,
    )


def process_prints(warehouse: Warehouse, prints: DataFrame) -> DataFrame:
    """Create a print order or queue a carrier follow-up for each print, and return the actions."""
    actions = decide_prints(warehouse, prints)
    with warehouse.lock(PRINTING_LOCK):
        _apply_label_actions(warehouse, actions)
    return actions


def process_new_and_waiting_prints(
    warehouse: Warehouse, prints: DataFrame
) -> DataFrame:
    """Like `process_prints`, but for prints read only once; also retries those still waiting."""
    waiting_table = warehouse.stored(WAITING_PRINTS)
    with warehouse.lock(PRINTING_LOCK, PRINTING_LOCK_TIMEOUT_SECONDS):
        new_prints = waiting_table.unseen(prints).selectExpr(
            *WAITING_PRINTS.columns, "false AS waited"
        )
        actions = decide_prints(
            warehouse, new_prints.union(waiting_table.read().selectExpr("*", "true"))
        )
        _apply_label_actions(
            warehouse, actions.where(f"NOT (waited AND {labels.NEEDS_FOLLOW_UP})")
        )
        waiting_table.merge(
            actions.where(f"waited != ({labels.NEEDS_FOLLOW_UP})"), delete_when="waited"
        )
    return actions.drop("waited")


def _apply_label_actions(warehouse: Warehouse, actions: DataFrame) -> None:
    pending_prints = warehouse.stored(PRINT_ORDERS).unseen(actions)
    follow_up_args = (
        labels.build_follow_up_commands(pending_prints),
        "carton_number",
        "started_at",
        "command_key",
    )
    run_concurrently(
        warehouse.spark,
        lambda: create_print_orders(
            warehouse, pending_prints.where(f"NOT {labels.NEEDS_FOLLOW_UP}")
        ),
        lambda: queue_commands(warehouse, PRINT_ORIGIN, *follow_up_args),
    )


def create_print_orders(warehouse: Warehouse, resolved_prints: DataFrame) -> None:
    """Append print orders with a label or an error label. The prints must not have an order yet."""
    queued_prints = resolved_prints.selectExpr(
        "*", f"{encode_folder_name('printer')} AS queue"
    )
    orders_table = warehouse.stored(PRINT_ORDERS)
    orders_table.append(labels.with_error_label(queued_prints))
    orders_table.tidy()


def _get_feed_prints(warehouse: Warehouse) -> DataFrame:
    select_exprs = ("command_value AS carton_number", "printer", STARTED_AT)
    return get_accepted_commands(warehouse.feed, [codes.PRINT], *select_exprs)


def decide_prints(warehouse: Warehouse, prints: DataFrame) -> DataFrame:
    """Run `resolve_label_actions` against the current tables and materialize the result."""
    tables = (warehouse.cartons, warehouse.docs, warehouse.facilities, warehouse.setup)
    return materialize(labels.resolve_label_actions(materialize(prints), *tables))
