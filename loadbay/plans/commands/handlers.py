"""Handlers that turn queued commands into carrier requests, processing each command once."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions.text import is_in
from loadbay.functions.times import DEFAULT_AS_OF, timestamp_literal
from loadbay.operators import requests
from loadbay.operators.commands import STARTED_AT
from loadbay.operators.grouping import first_by, aggregate_by_key
from loadbay.operators.joins import skew_join
from loadbay.operators.requests import Namespaces
from loadbay.operators.shipments import SHIPMENT
from loadbay.plans.carrier import trailers
from loadbay.plans.carrier.messaging import SendOptions, send_requests
from loadbay.plans.carrier.ship_units import (
    OPEN_UPGRADES,
    build_creates,
    finish_open_upgrades,
)
from loadbay.plans.cartons.routing import ltl_cancel_sweep
from loadbay.plans.commands import printers
from loadbay.plans.commands.intake import COMMANDS
from loadbay.plans.history.close_out import invoice_sweep
from loadbay.plans.pending import (
    COMMAND_QUEUES,
    COMMAND_RESULTS,
    COMMANDS_LOCK,
    PENDING_COMMANDS,
    QueueConsumer,
)
from loadbay.plans.together import run_concurrently
from loadbay.sources.schemas import Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

# Origin of external commands, submitted through the dispatcher or an ingestion job.
FEED_ORIGIN = "command_feed"

IS_PRINT = f"command_type = '{codes.PRINT}'"

REQUESTS = Table(
    "requests",
    ("feed_id", "seq_no"),
    """feed_id string, seq_no int, operation string, session_id bigint, payload string,
    reason string""",
)

_DETAIL_COLUMNS = ("command_type", "command_value", "started_at")
_QUEUED_TYPE_EXPR = "split_part(command, '|', 1)"


def queued_command_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    only_stored: bool = False,
    ship_via: str | None = None,
    session_id: int | None = None,
    delimiter: str = ",",
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Execute every queued command, writing its requests to the outbox exactly once.

    Unless `only_stored` is set, both sweeps and the print job run first, adding their commands to
    those queued by earlier runs, the dispatcher and ingestion jobs. Only commands queued since the
    last run are read. Returns their requests and marks each command as done, or as rejected with a
    reason. An upgrade stays open until a run finds its cancel confirmed and sends its create.

    `ship_via` overrides the cartons' ship via in create requests, `session_id` overrides the
    session ID of every request, and `delimiter` replaces the comma as the list separator.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    with warehouse.lock(COMMANDS_LOCK):
        if not only_stored:
            job_args = (spark, export_dir, warehouse.store_dir)
            run_concurrently(
                spark,
                lambda: invoice_sweep(*job_args, as_of=as_of),
                lambda: ltl_cancel_sweep(*job_args, as_of=as_of),
                lambda: printers.print_label_job(*job_args),
            )
        sending = SendOptions(as_of, namespaces, ship_via, session_id, delimiter)
        finish_open_upgrades(warehouse, "queued_command_job", sending)
        consumer = QueueConsumer(warehouse, "queued_command_job")
        submitted = read_submitted_commands(consumer)
        # Process print commands first, since they queue further commands.
        if consumer or not warehouse.stored(printers.WAITING_PRINTS).is_new():
            printers.process_new_and_waiting_prints(
                warehouse, get_distinct_prints(submitted)
            )
        queued = to_queued_commands(
            submitted.where(f"NOT {IS_PRINT}"), FEED_ORIGIN
        ).union(read_queued_commands(consumer))
        processed = execute_pending_commands(
            warehouse, deduplicate_commands(queued), sending
        )
        consumer.acknowledge()
    return processed.where("seq_no IS NOT NULL").selectExpr(
        "origin",
        "command_key",
        "seq_no",
        "operation",
        "command_value AS subject",
        "IF(operation = 'get_label', NULL, session_id) AS session_id",
        "IF(operation = 'get_label', NULL, payload) AS payload",
    )


def read_submitted_commands(consumer: QueueConsumer) -> DataFrame:
    """Read new commands from the dispatcher and ingestion jobs, each with its feed_id."""
    columns = ("feed_id", "command_type", "command_value", "printer")
    dispatched = consumer.take(COMMAND_QUEUES).select(*columns, "started_at")
    return dispatched.union(consumer.take(COMMANDS).selectExpr(*columns, STARTED_AT))


def get_distinct_prints(commands: DataFrame) -> DataFrame:
    """Return one print command per feed_id. Expects the `read_submitted_commands` schema."""
    columns = ["command_value AS carton_number", "printer", "started_at"]
    return first_by(
        commands.where(IS_PRINT), ["feed_id"], "struct(started_at)", columns
    )


def to_queued_commands(commands: DataFrame, origin: str) -> DataFrame:
    """Convert commands with a feed_id to the `read_queued_commands` schema."""
    key_exprs = (f"'{origin}' AS origin", "string(feed_id) AS command_key")
    return commands.selectExpr(*key_exprs, *_DETAIL_COLUMNS)


def read_queued_commands(consumer: QueueConsumer) -> DataFrame:
    """Read new commands queued by sweeps and print commands, keyed by origin and command_key."""
    pending = consumer.take(PENDING_COMMANDS).selectExpr(
        "*", f"{_QUEUED_TYPE_EXPR} AS command_type"
    )
    return pending.select("origin", "command_key", *_DETAIL_COLUMNS)


def deduplicate_commands(queued: DataFrame) -> DataFrame:
    """Deduplicate queued commands and add the idempotency key for their requests as `feed_id`.

    A command that originates from the feed keeps its feed_id. Jobs that read the feed directly
    send its requests under the same key, so no request is sent twice.
    """
    has_feed_id = is_in("origin", [FEED_ORIGIN, printers.PRINT_ORIGIN])
    feed_id_expr = (
        f"IF({has_feed_id}, command_key, origin || '/' || command_key) AS feed_id"
    )
    order_by = "struct(command_type, started_at)"
    return first_by(queued, COMMAND_RESULTS.key, order_by, _DETAIL_COLUMNS).selectExpr(
        "*", feed_id_expr
    )


def execute_pending_commands(
    warehouse: Warehouse, commands: DataFrame, sending: SendOptions
) -> DataFrame:
    """Run `handle_commands` on commands that have no result yet and record their outcomes.

    Expects the output of `deduplicate_commands`.
    """
    results = warehouse.stored(COMMAND_RESULTS)
    is_upgrade = f"command_type = '{codes.UPGRADE}'"
    commands = materialize(results.unseen(commands))
    upgrades = commands.where(is_upgrade).selectExpr(
        "*", f"{timestamp_literal(sending.as_of)} AS sent_at"
    )
    requests_df, _ = run_concurrently(
        warehouse.spark,
        lambda: handle_commands(warehouse, commands, sending),
        lambda: warehouse.stored(OPEN_UPGRADES).add_new(upgrades),
    )
    processed = skew_join(requests_df, commands, ["feed_id"], ["seq_no"])
    state_expr = f"IF(count(seq_no) = 0, 'rejected', IF(any({is_upgrade}), 'open', 'done')) AS state"
    results.append(
        aggregate_by_key(processed, results.key, state_expr, "max(reason) AS reason")
    )
    results.tidy()
    return processed


def handle_commands(
    warehouse: Warehouse, commands: DataFrame, sending: SendOptions
) -> DataFrame:
    """Send the requests for stored commands with feed_id, origin, command_type and command_value.

    Returns one `REQUESTS` row per request, plus one with a reason and a null seq_no per rejection.
    """
    handlers = {
        _handle_create: [codes.CREATE],
        _handle_cancel: [codes.CANCEL, codes.UPGRADE],
        _handle_get_label: [codes.GET_LABEL],
        _handle_load_and_manifest: codes.SHIPMENT_COMMANDS,
    }
    present_types = {
        row.command_type for row in commands.select("command_type").distinct().collect()
    }
    tasks = [
        partial(handler, warehouse, _filter_by_type(commands, command_types), sending)
        for handler, command_types in handlers.items()
        if present_types.intersection(command_types)
    ]
    results = [
        REQUESTS.empty(warehouse.spark),
        *run_concurrently(warehouse.spark, *tasks),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    return REQUESTS.conform(combined)


def _filter_by_type(commands: DataFrame, command_types: Sequence[str]) -> DataFrame:
    return commands.where(is_in("command_type", command_types))


def _send_valid_requests(
    warehouse: Warehouse,
    context: str,
    operation: str,
    requests_df: DataFrame,
    sending: SendOptions,
) -> DataFrame:
    """Send each command's single request, unless it has a rejection `reason`."""
    requests_df = sending.in_session(requests_df)
    valid_requests = requests_df.where("reason IS NULL")
    send_requests(
        warehouse, context, valid_requests, "feed_id", sending.as_of, sending.namespaces
    )
    return requests_df.selectExpr(
        "feed_id",
        "IF(reason IS NULL, 1, NULL) AS seq_no",
        f"'{operation}' AS operation",
        "session_id",
        "payload",
        "reason",
    )


def _handle_create(
    warehouse: Warehouse, commands: DataFrame, sending: SendOptions
) -> DataFrame:
    command_values = commands.select("feed_id", "command_value")
    requests_df = build_creates(
        warehouse, command_values, sending.ship_via, sending.delimiter
    )
    return _send_valid_requests(
        warehouse, codes.CREATE_CONTEXT, "create", requests_df, sending
    )


def _handle_cancel(
    warehouse: Warehouse, commands: DataFrame, sending: SendOptions
) -> DataFrame:
    requests_df = requests.build_cancel_requests(commands).selectExpr(
        "*", "string(NULL) AS reason"
    )
    return _send_valid_requests(
        warehouse, codes.CANCEL_CONTEXT, "cancel", requests_df, sending
    )


def _handle_get_label(
    warehouse: Warehouse, commands: DataFrame, sending: SendOptions
) -> DataFrame:
    """Request labels where needed. Commands queued by a print skip the check, which it has done."""
    requests_df = requests.build_label_requests(
        commands, warehouse.cartons, warehouse.docs, "origin"
    )
    needs_label = f"origin = '{printers.PRINT_ORIGIN}' OR outcome = 'requested'"
    requests_df = materialize(
        requests_df.selectExpr("*", f"IF({needs_label}, NULL, outcome) AS reason")
    )
    return _send_valid_requests(
        warehouse, codes.GET_LABEL_CONTEXT, "get_label", requests_df, sending
    )


def _handle_load_and_manifest(
    warehouse: Warehouse, commands: DataFrame, sending: SendOptions
) -> DataFrame:
    load_commands = _filter_by_type(commands, trailers.LOAD_COMMANDS)
    load_commands = load_commands.selectExpr("feed_id", f"command_value AS {SHIPMENT}")
    expected_loads = materialize(
        trailers.get_expected_loads(
            warehouse, load_commands.select(SHIPMENT).distinct()
        )
    )
    load_parts = sending.in_session(
        trailers.build_load_requests(warehouse, expected_loads)
    )
    trailers.send_load_requests(
        warehouse, load_parts, sending.as_of, sending.namespaces
    )
    load_results = skew_join(
        load_commands, load_parts, [SHIPMENT], ["feed_id"], "inner"
    ).selectExpr(
        "feed_id", "part_num AS seq_no", "'load' AS operation", "session_id", "payload"
    )
    commands_with_counts = skew_join(
        load_commands, expected_loads, [SHIPMENT], ["feed_id"]
    )
    empty_loads = commands_with_counts.where("parts = 0")
    rejections = empty_loads.selectExpr(
        "feed_id", "'count_code ' || expected AS reason"
    )

    manifest_requests = requests.build_manifest_requests(
        _filter_by_type(commands, trailers.MANIFEST_COMMANDS)
    )
    manifest_requests = manifest_requests.selectExpr("*", "string(NULL) AS reason")
    manifest_results = (
        _send_valid_requests(
            warehouse, codes.MANIFEST_CONTEXT, "manifest", manifest_requests, sending
        )
        .join(commands_with_counts.select("feed_id", "parts"), "feed_id", "left")
        .withColumn("seq_no", F.expr("coalesce(parts, 0) + 1"))
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, [load_results, rejections, manifest_results])
