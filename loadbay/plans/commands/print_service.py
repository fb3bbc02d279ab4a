"""End-to-end print pipeline, from a file or command through carrier requests to a print order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay import codes
from loadbay.functions.text import map_value
from loadbay.functions.times import DEFAULT_AS_OF
from loadbay.operators import documents, labels
from loadbay.operators.commands import STARTED_AT, parse_lines, parse_spooled_lines
from loadbay.operators.outcomes import resolve_print_outcomes
from loadbay.operators.requests import Namespaces
from loadbay.plans.carrier.applying import CARTON_EVENTS, apply_new_responses
from loadbay.plans.carrier.messaging import SendOptions
from loadbay.plans.commands.handlers import handle_commands
from loadbay.plans.commands.intake import read_feed_with_logs, route_spool
from loadbay.plans.commands.printers import (
    PRINT_ORDERS,
    PRINT_ORIGIN,
    PRINTING_LOCK,
    create_print_orders,
)
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import record_errors, build_error_entries, quarantine
from loadbay.sources.schemas import CARTONS, COMMAND_FEED, LABEL_DOCS
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

_RESPONSE_CONTEXTS = (
    codes.CREATE_CONTEXT,
    codes.CANCEL_CONTEXT,
    codes.GET_LABEL_CONTEXT,
)


def print_service_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    spool_dir: str | None = None,
    logs_dir: str | None = None,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Process each print file and command into one print order via lookup, request and response.

    Each print uses the carton state produced by carrier responses before its start time, so a
    reprint reuses the label from an earlier print. Prints still `waiting` for a response are
    completed by a later run. error_code is 0 if there is a label, otherwise it identifies the
    failed step. Other print files pass through, rejected lines are quarantined, and all responses
    are applied to the stored documents and cartons. Reruns never duplicate a request or a print.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    with warehouse.lock(PRINTING_LOCK):
        prints, _ = run_concurrently(
            spark,
            lambda: _ingest_print_commands(warehouse, spool_dir, logs_dir),
            lambda: apply_new_responses(
                warehouse, _RESPONSE_CONTEXTS, as_of, documents.create_effects
            ),
        )
        outcomes = _resolve_prints(warehouse, prints, as_of)
        pending_prints = warehouse.stored(PRINT_ORDERS).unseen(outcomes)
        _send_print_requests(warehouse, pending_prints, SendOptions(as_of, namespaces))
        create_print_orders(warehouse, pending_prints.where("NOT waiting"))
    return outcomes.selectExpr(
        "feed_id",
        "channel",
        "carton_number",
        "printer",
        "label_action",
        "label_url",
        "waiting",
        "IF(label_url IS NULL, error_code, 0) AS error_code",
    )


def _ingest_print_commands(
    warehouse: Warehouse, spool_dir: str | None, logs_dir: str | None
) -> DataFrame:
    """Return logged and spooled print commands; route other files and quarantine invalid lines."""
    spool_lines = parse_spooled_lines(route_spool(warehouse, spool_dir))
    log_lines = parse_lines(read_feed_with_logs(warehouse, logs_dir)).selectExpr(
        "*", "'LINE' AS channel"
    )
    lines = log_lines.union(spool_lines.selectExpr("*", "'SPOOL'"))
    lines = materialize(
        lines.where(f"status != 'ok' OR command_type = '{codes.PRINT}'").distinct()
    )
    quarantine(warehouse, COMMAND_FEED, lines.where("status != 'ok'"), "status")
    return lines.where("status = 'ok'").selectExpr(
        "feed_id", "channel", "command_value AS carton_number", "printer", STARTED_AT
    )


def _resolve_prints(
    warehouse: Warehouse, prints: DataFrame, as_of: datetime
) -> DataFrame:
    """Resolve each print using point-in-time state from the exported tables and the event log."""
    events = warehouse.stored(CARTON_EVENTS).read()
    cartons = warehouse.exported(CARTONS)
    docs = warehouse.exported(LABEL_DOCS)
    enriched_prints = materialize(documents.with_earlier_events(prints, events, docs))
    actions = labels.resolve_label_actions(
        enriched_prints, cartons, docs, warehouse.facilities, warehouse.setup
    )
    return materialize(resolve_print_outcomes(materialize(actions), events, as_of))


def _send_print_requests(
    warehouse: Warehouse, prints: DataFrame, send_options: SendOptions
) -> None:
    """Send each print's request, plus an upgrade's create request once its cancel is confirmed."""
    follow_up_expr = map_value("label_action", labels.FOLLOW_UPS)
    command_types_expr = (
        f"array_compact(array({follow_up_expr}, IF(cancelled, '{codes.CREATE}', NULL)))"
    )
    commands = prints.selectExpr(
        "string(feed_id) AS feed_id",
        f"'{PRINT_ORIGIN}' AS origin",
        f"explode({command_types_expr}) AS command_type",
        "carton_number AS command_value",
    )
    rejected_commands = handle_commands(
        warehouse, materialize(commands), send_options
    ).where("reason IS NOT NULL")
    record_errors(
        warehouse,
        "print_service_job",
        build_error_entries(rejected_commands, "command", "feed_id", "reason"),
    )
