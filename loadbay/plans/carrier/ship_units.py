"""Jobs that process carton-level commands: create, cancel, upgrade and get-label."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions.times import DEFAULT_AS_OF
from loadbay.operators import outcomes, requests
from loadbay.operators.commands import STARTED_AT, get_accepted_commands
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.hot_keys import materialize_for_sampling
from loadbay.operators.requests import Namespaces
from loadbay.operators.responses import parse_carton_responses
from loadbay.plans.carrier.messaging import (
    LOCK_TIMEOUT_SECONDS,
    SendOptions,
    send_requests,
)
from loadbay.plans.commands.intake import COMMANDS
from loadbay.plans.pending import COMMAND_RESULTS, COMMANDS_LOCK
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import record_errors, build_error_entries
from loadbay.sources.schemas import Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

UPGRADE_OUTCOMES = Table(
    "upgrade_outcomes",
    ("feed_id",),
    "feed_id bigint, carton_number string, error_code int, label_url string, tracking_nbr string",
)

# Queued upgrades whose cancel request has been sent and is awaiting a response.
OPEN_UPGRADES = Table(
    "open_upgrades",
    ("feed_id",),
    """feed_id string, origin string, command_key string, command_value string,
    started_at timestamp_ntz, sent_at timestamp_ntz""",
)

UPGRADE_ID_COLUMNS = ("feed_id", "origin", "command_key", "command_value")

_CARTON_NUMBER_EXPR = "command_value AS carton_number"


def create_ship_unit_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    ship_via: str | None = None,
    delimiter: str = ",",
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Send a domestic, international or multi-carton create request for each create command.

    Commands for unknown or empty cartons are rejected and recorded as errors. `ship_via` overrides
    each carton's ship via, and `delimiter` sets the separator for carton lists.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    commands = materialize(
        get_accepted_commands(warehouse.feed, [codes.CREATE], "command_value")
    )
    create_requests = build_creates(warehouse, commands, ship_via, delimiter)
    errors = build_error_entries(
        create_requests.where("route = 'rejected'"), "command", "feed_id", "reason"
    )
    record_errors(warehouse, "create_ship_unit_job", errors)
    sendable = create_requests.where("route != 'rejected'")
    send_requests(
        warehouse, codes.CREATE_CONTEXT, sendable, "feed_id", as_of, namespaces
    )
    return create_requests.drop("reason")


def cancel_ship_unit_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Send a cancel request for each cancel command and as the first step of each upgrade."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    command_types = [codes.CANCEL, codes.UPGRADE]
    commands = materialize(
        get_accepted_commands(
            warehouse.feed, command_types, "command_type", "command_value"
        )
    )
    cancel_requests = requests.build_cancel_requests(commands)
    send_requests(
        warehouse, codes.CANCEL_CONTEXT, cancel_requests, "feed_id", as_of, namespaces
    )
    return cancel_requests


def get_ship_label_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Send a request for each get-label command whose carton has a tracking number but no label.

    Returns each get-label command with its outcome: 'requested', or the reason it was skipped
    ('has_label', 'untracked', 'unknown_carton').
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    commands = get_accepted_commands(warehouse.feed, [codes.GET_LABEL], "command_value")
    label_requests = materialize(
        requests.build_label_requests(commands, warehouse.cartons, warehouse.docs)
    )
    sendable = label_requests.where("outcome = 'requested'")
    send_requests(
        warehouse, codes.GET_LABEL_CONTEXT, sendable, "feed_id", as_of, namespaces
    )
    return label_requests.withColumn(
        "payload", F.expr("IF(outcome = 'requested', payload, NULL)")
    )


def upgrade_create_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Send a create request for each upgrade whose cancel the carrier has confirmed.

    Returns every upgrade command as 'unconfirmed', 'refused', 'rejected' or 'sent'. Late-arriving
    confirmations are handled in the next run. A rejected create leaves a cancelled carton without
    a label, so it is recorded as an error. Queued upgrades are also completed, but are not
    included in the result.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    with warehouse.lock(COMMANDS_LOCK, LOCK_TIMEOUT_SECONDS):
        finish_open_upgrades(
            warehouse, "upgrade_create_job", SendOptions(as_of, namespaces)
        )
    cancel_responses = (
        parse_carton_responses(warehouse.messages).where("is_cancel").drop("raw_text")
    )
    upgrades = materialize(
        outcomes.with_cancel_response(
            _get_upgrade_commands(warehouse), materialize_for_sampling(cancel_responses)
        ).selectExpr(
            "feed_id",
            "carton_number",
            "cancel.req_resp_id AS cancel_id",
            f"{outcomes.CANCEL_CONFIRMED} AS confirmed",
        )
    )
    confirmed = upgrades.where("confirmed").selectExpr(
        "feed_id", "carton_number AS command_value"
    )
    create_requests = build_creates(warehouse, confirmed)
    results = upgrades.join(create_requests, "feed_id", "left").selectExpr(
        "feed_id",
        "carton_number",
        "cancel_id",
        """CASE WHEN cancel_id IS NULL THEN 'unconfirmed' WHEN NOT confirmed THEN 'refused'
                WHEN route = 'rejected' THEN 'rejected' ELSE 'sent' END AS upgrade_state""",
        "route",
        "session_id",
        "payload",
    )
    sendable = create_requests.where("route != 'rejected'")
    run_concurrently(
        spark,
        lambda: send_requests(
            warehouse, codes.CREATE_CONTEXT, sendable, "feed_id", as_of, namespaces
        ),
        lambda: record_unlabelled_cartons(
            warehouse, "upgrade_create_job", results.where("route = 'rejected'")
        ),
    )
    return results


def upgrade_ship_unit_job(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each upgrade command to its cancel and create responses, and upsert the outcome.

    `error_code` is 0 for a new label, -1 for no cancel response, 1 for a refused cancel and 2 for a
    failed create. A failed create leaves the carton without a label, so it is recorded as an error.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    responses = materialize(parse_carton_responses(warehouse.messages).drop("raw_text"))
    upgrade_outcomes = outcomes.upgrade_outcomes(
        _get_upgrade_commands(warehouse), responses
    )
    results = warehouse.stored(UPGRADE_OUTCOMES).merge(upgrade_outcomes)
    failed_creates = results.where(f"error_code = {outcomes.CREATE_FAILED}")
    record_unlabelled_cartons(warehouse, "upgrade_ship_unit_job", failed_creates)
    return results


def finish_open_upgrades(
    warehouse: Warehouse, job_name: str, options: SendOptions
) -> None:
    """Run `finish_upgrades` on open upgrades, parsing only messages in their response windows.

    A delayed cancel request gets a delayed response, so a ten-minute window applies after both the
    command time and the send time.
    """
    if (table := warehouse.stored(OPEN_UPGRADES)).is_new():
        return
    window_starts_expr = (
        "explode(array_distinct(array(started_at, sent_at))) AS started_at"
    )
    upgrades = materialize(
        table.read().selectExpr(*UPGRADE_ID_COLUMNS, window_starts_expr)
    )
    responses = parse_carton_responses(
        outcomes.filter_to_response_window(warehouse.messages, upgrades)
    )
    cancel_responses = materialize(responses.where("is_cancel").drop("raw_text"))
    finish_upgrades(
        warehouse, job_name, get_cancel_outcomes(upgrades, cancel_responses), options
    )


def get_cancel_outcomes(upgrades: DataFrame, responses: DataFrame) -> DataFrame:
    """Return `UPGRADE_ID_COLUMNS` and a `confirmed` flag for upgrades with a cancel response."""
    with_responses = outcomes.with_cancel_response(
        upgrades.selectExpr("*", _CARTON_NUMBER_EXPR), responses
    )
    confirmed_expr = f"{outcomes.CANCEL_CONFIRMED} AS confirmed"
    return with_responses.where("cancel IS NOT NULL").selectExpr(
        *UPGRADE_ID_COLUMNS, confirmed_expr
    )


def finish_upgrades(
    warehouse: Warehouse,
    job_name: str,
    cancel_outcomes: DataFrame,
    options: SendOptions,
) -> None:
    """Send one create request per confirmed upgrade and close all upgrades in `cancel_outcomes`."""
    cancel_outcomes = materialize(
        aggregate_by_key(
            cancel_outcomes, UPGRADE_ID_COLUMNS, "any(confirmed) AS confirmed"
        )
    )
    if cancel_outcomes.isEmpty():
        return
    confirmed = cancel_outcomes.where("confirmed").select("feed_id", "command_value")
    create_requests = build_creates(
        warehouse, confirmed, options.ship_via, options.delimiter
    )
    sendable = options.in_session(create_requests).where("reason IS NULL")
    results = cancel_outcomes.join(
        create_requests.select("feed_id", "reason"), "feed_id", "left"
    ).selectExpr(
        "* EXCEPT (reason)",
        _CARTON_NUMBER_EXPR,
        "IF(confirmed AND reason IS NULL, 'done', 'rejected') AS state",
        "IF(confirmed, reason, 'cancel_refused') AS reason",
    )
    context = codes.CREATE_CONTEXT
    as_of = options.as_of
    run_concurrently(
        warehouse.spark,
        lambda: send_requests(
            warehouse, context, sendable, "feed_id", as_of, options.namespaces
        ),
        lambda: record_unlabelled_cartons(
            warehouse, job_name, results.where("confirmed AND state = 'rejected'")
        ),
        lambda: warehouse.stored(COMMAND_RESULTS).merge(results),
    )
    closed_upgrades = cancel_outcomes.selectExpr(
        "*", "NULL AS started_at", "NULL AS sent_at"
    )
    warehouse.stored(OPEN_UPGRADES).merge(closed_upgrades, delete_when="true")


def build_creates(
    warehouse: Warehouse,
    commands: DataFrame,
    ship_via: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Materialize `build_create_requests` for stored commands with `feed_id` and `command_value`."""
    lines = warehouse.lines
    requested_cartons = materialize(
        requests.get_requested_cartons(commands, warehouse.cartons, lines, delimiter)
    )
    tables = (lines, warehouse.facilities, warehouse.bom, warehouse.setup)
    return materialize(
        requests.build_create_requests(
            commands, requested_cartons, *tables, ship_via, delimiter
        )
    )


def _get_upgrade_commands(warehouse: Warehouse) -> DataFrame:
    """Return upgrade commands from the feed and from ingested text logs."""
    columns = (_CARTON_NUMBER_EXPR, STARTED_AT)
    feed_upgrades = get_accepted_commands(warehouse.feed, [codes.UPGRADE], *columns)
    commands_table = warehouse.stored(COMMANDS)
    if commands_table.is_new():
        return feed_upgrades
    ingested_upgrades = commands_table.read().where(f"command_type = '{codes.UPGRADE}'")
    return feed_upgrades.union(
        ingested_upgrades.selectExpr("feed_id", *columns)
    ).distinct()


def record_unlabelled_cartons(
    warehouse: Warehouse, job_name: str, upgrades: DataFrame
) -> None:
    """Record an error for each carton that these upgrades left cancelled without a new label."""
    carton_numbers = upgrades.select("carton_number").distinct()
    errors = build_error_entries(
        carton_numbers, "carton", "carton_number", "'cancelled_without_label'"
    )
    record_errors(warehouse, job_name, errors)
