"""Track create, cancel and upgrade commands from request to carrier response."""

from datetime import datetime, timedelta
from time import monotonic

from pyspark.sql import DataFrame, SparkSession

from loadbay import codes
from loadbay.functions.text import is_in, map_value
from loadbay.functions.times import DEFAULT_AS_OF, timestamp_literal
from loadbay.operators import outcomes
from loadbay.operators.commands import STARTED_AT, filter_commands_by_type
from loadbay.operators.labels import FOLLOW_UPS
from loadbay.operators.requests import Namespaces
from loadbay.operators.responses import parse_carton_responses
from loadbay.plans.carrier import ship_units
from loadbay.plans.carrier.messaging import LOCK_TIMEOUT_SECONDS, SendOptions
from loadbay.plans.commands import handlers
from loadbay.plans.commands.printers import PRINT_ORIGIN, decide_prints
from loadbay.plans.pending import COMMANDS_LOCK, QueueConsumer
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import CARRIER_MESSAGES, COMMAND_FEED, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse
from loadbay.streaming.runner import deduplicate_across_batches, run_stream

JOB = "open_command_stream"
TRACKED_COMMAND_TYPES = (codes.CREATE, codes.CANCEL, codes.UPGRADE)

_COMMAND_COLUMNS = (
    "feed_id",
    "origin",
    "command_key",
    "command_type",
    "command_value",
    "started_at",
)
_RESPONSE_TYPE = "struct<req_resp_id long, created_dttm timestamp_ntz, outcome string, has_label boolean>"
_TWO_STEP_TIMEOUT = f"2 * {outcomes.STEP_TIMEOUT}"

FOLLOWED_COMMANDS = Table(
    "followed_commands",
    ("feed_id",),
    f"""feed_id string, origin string, command_key string, command_type string,
    command_value string, started_at timestamp_ntz, answer {_RESPONSE_TYPE}, renewal {_RESPONSE_TYPE}""",
    dated_by="started_at",
)

SEEN_ANSWERS = Table(
    "seen_answers",
    ("req_resp_id", "seq_no"),
    """req_resp_id bigint, seq_no int, created_dttm timestamp_ntz, outcome string,
    is_cancel boolean, carton_number string, has_label boolean""",
    dated_by="created_dttm",
)

# Upgrades with a confirmed cancel but no new label for the carton. An entry counts as an error
# from `overdue_at` onward, and is removed if the label arrives late.
UNLABELLED_UPGRADES = Table(
    "unlabelled_upgrades",
    ("feed_id",),
    "feed_id string, carton_number string, overdue_at timestamp_ntz",
)


def open_command_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    every: str | None = None,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Send each create, cancel and upgrade command and track it until the carrier responds.

    Commands come from the feed, from prints that need a label and from the stored queues. Each step
    is matched to the first response for its carton within ten minutes of event time, however late
    it arrives, and is 'waiting' or 'timed_out' without one. An upgrade's create is sent once its
    cancel is confirmed, and a carton that then receives no label is recorded as an error.

    Returns the steps of commands that have a feed_id; sweep commands are stored but not returned.
    `as_of` is the start time, which advances with elapsed time if the stream keeps running.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    start_time = monotonic()

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        now = as_of + timedelta(seconds=int(monotonic() - start_time) if every else 0)
        with warehouse.lock(COMMANDS_LOCK, LOCK_TIMEOUT_SECONDS):
            consumer = QueueConsumer(warehouse, JOB)
            queued = handlers.read_submitted_commands(
                consumer
            ), handlers.read_queued_commands(consumer)
            if batch_label or consumer:
                commands, responses = run_concurrently(
                    spark,
                    lambda: _get_new_commands(warehouse, batch, *queued),
                    lambda: _record_new_responses(warehouse, batch, batch_label),
                )
                _advance_commands(
                    warehouse, commands, responses, SendOptions(now, namespaces)
                )
                consumer.acknowledge()
            overdue = warehouse.read(UNLABELLED_UPGRADES).where(
                f"overdue_at <= {timestamp_literal(now)}"
            )
            ship_units.record_unlabelled_cartons(warehouse, JOB, overdue)

    input_tables = (COMMAND_FEED, CARRIER_MESSAGES)
    stream = _union_commands_and_responses(*map(warehouse.arriving, input_tables))
    run_stream(warehouse, "open_commands", stream, process_batch, every)
    # Run an empty batch to handle queued commands and timeouts even when no file arrives.
    process_batch(
        _union_commands_and_responses(*(table.empty(spark) for table in input_tables)),
        "",
    )
    tracked = warehouse.read(FOLLOWED_COMMANDS).where("feed_id = command_key")
    with_numeric_id = tracked.selectExpr(
        "* EXCEPT (feed_id)", "try_cast(feed_id AS BIGINT) AS feed_id"
    )
    return outcomes.build_command_steps(with_numeric_id, as_of)


def _union_commands_and_responses(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union commands and responses so that they share one streaming query and checkpoint."""
    commands = filter_commands_by_type(
        feed, (*TRACKED_COMMAND_TYPES, codes.PRINT)
    ).selectExpr("feed_id", "command_type", "command_value", "printer", STARTED_AT)
    is_carton_message = is_in(
        "message_context", (codes.CREATE_CONTEXT, codes.CANCEL_CONTEXT)
    )
    responses = messages.where(f"msg_type = 'RESPONSE' AND {is_carton_message}")
    return commands.unionByName(responses, allowMissingColumns=True)


def _get_new_commands(
    warehouse: Warehouse, batch: DataFrame, submitted: DataFrame, queued: DataFrame
) -> DataFrame:
    """Return commands not yet tracked, mapping each print to the follow-up command it needs."""
    feed_commands = batch.where("feed_id IS NOT NULL").select(submitted.columns)
    incoming = materialize(submitted.union(feed_commands))
    follow_ups = decide_prints(
        warehouse, handlers.get_distinct_prints(incoming)
    ).selectExpr(
        "*",
        f"{map_value('label_action', FOLLOW_UPS)} AS command_type",
        "carton_number AS command_value",
    )
    candidates = (
        handlers.to_queued_commands(incoming, handlers.FEED_ORIGIN)
        .union(handlers.to_queued_commands(follow_ups, PRINT_ORIGIN))
        .union(queued)
        .where(is_in("command_type", TRACKED_COMMAND_TYPES))
    )
    commands = handlers.deduplicate_commands(candidates).select(*_COMMAND_COLUMNS)
    return materialize(warehouse.stored(FOLLOWED_COMMANDS).unseen(commands))


def _record_new_responses(
    warehouse: Warehouse, batch: DataFrame, batch_label: str
) -> DataFrame:
    parsed = materialize(parse_carton_responses(batch))
    quarantine(
        warehouse, CARRIER_MESSAGES, parsed.where("outcome = 'unreadable'"), "outcome"
    )
    with_carton = parsed.where("carton_number IS NOT NULL")
    responses = with_carton.selectExpr(
        "*", "startswith(label_url, 'http') IS TRUE AS has_label"
    )
    return deduplicate_across_batches(
        warehouse.stored(SEEN_ANSWERS), responses, batch_label
    )


def _advance_commands(
    warehouse: Warehouse,
    commands: DataFrame,
    responses: DataFrame,
    send_options: SendOptions,
) -> None:
    """Send commands and apply responses. Writes are idempotent; command state is written last."""
    changed_states, _ = run_concurrently(
        warehouse.spark,
        lambda: _get_changed_states(warehouse, commands, responses),
        lambda: handlers.execute_pending_commands(warehouse, commands, send_options),
    )
    upgrades = changed_states.where(
        f"command_type = '{codes.UPGRADE}' AND answer IS NOT NULL"
    )
    on_time_outcomes = upgrades.selectExpr(
        *ship_units.UPGRADE_ID_COLUMNS, "answer.outcome = 'ok' AS confirmed"
    )
    # A cancel sent after its step timed out must still be followed by its create.
    open_upgrades = warehouse.read(ship_units.OPEN_UPGRADES).selectExpr(
        *ship_units.UPGRADE_ID_COLUMNS, "sent_at AS started_at"
    )
    cancel_outcomes = on_time_outcomes.union(
        ship_units.get_cancel_outcomes(open_upgrades, responses)
    )
    run_concurrently(
        warehouse.spark,
        lambda: ship_units.finish_upgrades(
            warehouse, JOB, cancel_outcomes, send_options
        ),
        lambda: _track_unlabelled_upgrades(warehouse, upgrades),
    )
    warehouse.stored(FOLLOWED_COMMANDS).merge(changed_states)


def _get_changed_states(
    warehouse: Warehouse, commands: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the states of new commands and of tracked commands changed by a new response."""
    response_times = responses.selectExpr("created_dttm AS started_at")
    prior_states = materialize(
        warehouse.stored(FOLLOWED_COMMANDS).around(response_times, _TWO_STEP_TIMEOUT)
    )
    candidates = commands.union(prior_states.select(*_COMMAND_COLUMNS))
    command_times = candidates.selectExpr("started_at AS created_dttm")
    seen_responses = warehouse.stored(SEEN_ANSWERS).around(
        command_times, _TWO_STEP_TIMEOUT
    )
    return materialize(
        outcomes.with_command_responses(candidates, seen_responses).subtract(
            prior_states
        )
    )


def _track_unlabelled_upgrades(warehouse: Warehouse, upgrades: DataFrame) -> None:
    overdue_at = (
        f"coalesce(renewal.created_dttm, answer.created_dttm + {outcomes.STEP_TIMEOUT})"
    )
    changes = upgrades.selectExpr(
        "*", "command_value AS carton_number", f"{overdue_at} AS overdue_at"
    )
    is_resolved = "answer.outcome != 'ok' OR renewal.has_label"
    warehouse.stored(UNLABELLED_UPGRADES).merge(changes, delete_when=is_resolved)
