"""Resolve outcomes of commands that need a carrier response: upgrades and prints with no label."""

from datetime import datetime

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.functions.text import map_value
from loadbay.functions.times import timestamp_literal, to_micros
from loadbay.operators.grouping import first_by
from loadbay.operators.joins import prefilter
from loadbay.operators.labels import FAILURE_CODES, NEEDS_FOLLOW_UP
from loadbay.operators.ordering import asof_join_forward

# Timeout for a single carrier request.
STEP_TIMEOUT_MINUTES = 10
STEP_TIMEOUT = f"INTERVAL {STEP_TIMEOUT_MINUTES} MINUTES"

# Upgrade error codes.
NO_CANCEL = -1
UPGRADED = 0
CANCEL_REFUSED = 1
CREATE_FAILED = 2

CANCEL_CONFIRMED = "((cancel.outcome = 'ok') IS TRUE)"

_RESPONSE_ORDER = ["created_dttm", "req_resp_id", "seq_no"]


def with_cancel_response(commands: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each upgrade's `cancel` response, matched on carton_number and started_at."""
    return _with_next_response(
        commands, "started_at", _get_cancel_responses(responses), "cancel"
    )


def upgrade_outcomes(
    commands: DataFrame, responses: DataFrame, *extra_cols: str
) -> DataFrame:
    """Match commands, by carton_number and started_at, to a cancel and then a create response.

    Adds error_code and, on success, the new label_url and tracking_nbr. `responses` comes from
    `parse_carton_responses`; `extra_cols` may reference `cancel` and `cancel.renewal`.
    """
    creates = _get_label_responses(responses.where("NOT is_recovery"))
    cancels = _with_next_response(
        _get_cancel_responses(responses), "created_dttm", creates, "renewal"
    )
    return _with_next_response(commands, "started_at", cancels, "cancel").selectExpr(
        *commands.columns,
        f"""CASE WHEN cancel IS NULL THEN {NO_CANCEL}
                 WHEN cancel.outcome = 'error' THEN {CANCEL_REFUSED}
                 WHEN cancel.renewal.label_url IS NOT NULL THEN {UPGRADED}
                 ELSE {CREATE_FAILED} END AS error_code""",
        f"IF(error_code = {UPGRADED}, cancel.renewal.label_url, NULL) AS label_url",
        f"IF(error_code = {UPGRADED}, cancel.renewal.tracking_nbr, NULL) AS tracking_nbr",
        *extra_cols,
    )


def with_command_responses(commands: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the first response (`answer`) to creates, cancels and upgrades; upgrades get `renewal`.

    `commands` needs feed_id, command_type, command_value and started_at. A create matches a
    response for any carton in its list. `renewal` is the first create response after a confirmed
    cancel. Both columns are nullable structs of req_resp_id, created_dttm, outcome and has_label.
    """
    payload_expr = "struct(req_resp_id, created_dttm, outcome, has_label) AS told"
    payloads = responses.selectExpr(
        "carton_number", "is_cancel", *_RESPONSE_ORDER, payload_expr
    )
    creates = payloads.where("NOT is_cancel")
    cancels = _with_next_response(
        payloads.where("is_cancel"), "created_dttm", creates, "renewal"
    )
    events = cancels.unionByName(creates, allowMissingColumns=True)
    carton_numbers = (
        "IF(is_cancel, array(command_value), array_distinct(split(command_value, ',')))"
    )
    requests = commands.selectExpr(
        "*", f"command_type != '{codes.CREATE}' AS is_cancel"
    ).selectExpr(
        "feed_id",
        "started_at",
        "is_cancel",
        f"explode({carton_numbers}) AS carton_number",
    )
    matched = _with_next_response(
        requests, "started_at", events, "next", "is_cancel"
    ).where("next IS NOT NULL")
    sort_key = f"struct({', '.join(f'next.{name}' for name in _RESPONSE_ORDER)})"
    needs_renewal = f"command_type = '{codes.UPGRADE}' AND next.told.outcome = 'ok'"
    joined = commands.join(
        first_by(matched, ["feed_id"], sort_key, ["next"]), "feed_id", "left"
    )
    renewal_expr = f"IF({needs_renewal}, next.renewal.told, NULL) AS renewal"
    return joined.selectExpr(*commands.columns, "next.told AS answer", renewal_expr)


def build_command_steps(commands: DataFrame, as_of: datetime) -> DataFrame:
    """Expand `with_command_responses` output into each first step and any upgrade create step."""
    steps_expr = f"""inline(array(
        struct(1 AS step_no, IF(command_type = '{codes.CREATE}', 'create', 'cancel') AS operation,
               started_at, answer),
        struct(2 AS step_no, 'create' AS operation, answer.created_dttm AS started_at,
               renewal AS answer)))"""
    needs_renewal = (
        f"command_type = '{codes.UPGRADE}' AND answer.outcome = 'ok' AS renews"
    )
    no_response_state = f"IF(started_at + {STEP_TIMEOUT} > {timestamp_literal(as_of)}, 'waiting', 'timed_out')"
    return (
        commands.selectExpr(
            "feed_id", "command_value AS subject", needs_renewal, steps_expr
        )
        .where("step_no = 1 OR renews")
        .selectExpr(
            "feed_id",
            "step_no",
            "operation",
            "subject",
            "started_at",
            "answer.req_resp_id AS response_id",
            f"coalesce(answer.outcome, {no_response_state}) AS step_state",
        )
    )


def filter_to_response_window(messages: DataFrame, commands: DataFrame) -> DataFrame:
    """Return a superset of the messages within the timeout of a small command set's started_at."""
    min_time, max_time = commands.selectExpr(
        "min(started_at)", f"max(started_at) + {STEP_TIMEOUT}"
    ).first()
    if min_time is None:
        return messages.limit(0)

    def time_bucket_sql(time_col: str) -> str:
        return f"({to_micros(time_col)} DIV {STEP_TIMEOUT_MINUTES * 60 * 10**6})"

    start_bucket = time_bucket_sql("started_at")
    buckets = commands.selectExpr(
        f"explode(array({start_bucket}, {start_bucket} + 1)) AS slot"
    )
    candidates = messages.where(
        f"created_dttm BETWEEN {timestamp_literal(min_time)} AND {timestamp_literal(max_time)}"
    )
    return prefilter(
        candidates.selectExpr("*", f"{time_bucket_sql('created_dttm')} AS slot"),
        buckets,
        "slot",
    )


def resolve_print_outcomes(
    actions: DataFrame, responses: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the follow-up label or error code to `resolve_label_actions` rows that have started_at.

    A print is `waiting`, with no error code, while a response is pending and has not timed out.
    `cancelled` flags upgrades whose cancel is confirmed.
    """
    pending_prints = actions.drop("label_url", "error_code")
    base_cols = pending_prints.columns
    pending_since = f"""CASE WHEN cancel IS NULL THEN started_at
        WHEN {CANCEL_CONFIRMED} AND cancel.renewal IS NULL THEN cancel.created_dttm END AS since"""
    upgrade_results = upgrade_outcomes(
        pending_prints.where("label_action = 'upgrade'"),
        responses,
        pending_since,
        f"{CANCEL_CONFIRMED} AS cancelled",
    )
    requests = pending_prints.where("label_action IN ('create', 'get_label')")
    requests = requests.selectExpr("*", "label_action = 'get_label' AS is_recovery")
    request_results = _with_next_response(
        requests, "started_at", _get_label_responses(responses), "answer", "is_recovery"
    )
    request_pending_since = "IF(answer IS NULL, started_at, NULL)"
    failure_code = map_value("label_action", FAILURE_CODES)
    follow_up_results = (
        upgrade_results.select(*base_cols, "label_url", "since", "cancelled")
        .union(
            request_results.selectExpr(
                *base_cols, "answer.label_url", request_pending_since, "false"
            )
        )
        .selectExpr(
            "*",
            f"(since + {STEP_TIMEOUT} > {timestamp_literal(as_of)}) IS TRUE AS waiting",
        )
        .selectExpr(
            "*",
            f"IF(label_url IS NULL AND NOT waiting, {failure_code}, NULL) AS error_code",
        )
    )
    resolved = actions.where(f"NOT {NEEDS_FOLLOW_UP}")
    resolved = resolved.selectExpr("*", "false AS waiting", "false AS cancelled")
    return resolved.unionByName(follow_up_results.drop("since"))


def _get_cancel_responses(responses: DataFrame) -> DataFrame:
    return responses.where("is_cancel").select(
        "carton_number", *_RESPONSE_ORDER, "outcome"
    )


def _get_label_responses(responses: DataFrame) -> DataFrame:
    return responses.where("NOT is_cancel").selectExpr(
        "carton_number",
        "is_recovery",
        *_RESPONSE_ORDER,
        "IF(startswith(label_url, 'http'), label_url, NULL) AS label_url",
        "tracking_nbr",
    )


def _with_next_response(
    df: DataFrame, time_col: str, responses: DataFrame, name: str, *extra_keys: str
) -> DataFrame:
    keys = ["carton_number", *extra_keys]
    return asof_join_forward(
        df,
        time_col,
        responses,
        _RESPONSE_ORDER,
        keys=keys,
        within=STEP_TIMEOUT,
        name=name,
    )
