"""Carrier traffic analysis: request-response pairing, latency, error rates and log filtering."""

from pyspark.sql import DataFrame

from loadbay.functions.times import millis_between
from loadbay.functions.xml_reader import with_xml_fields
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.hot_keys import materialize_for_sampling
from loadbay.operators.joins import join_dimension, skew_join
from loadbay.operators.ordering import asof_join_forward, with_neighbours
from loadbay.operators.responses import HAS_ERROR, OPERATION
from loadbay.operators.setup import get_code_rows

SESSION_KEYS = ["operation", "session_id"]

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

_PAIR_COLUMNS = (
    "req_resp_id AS request_id",
    *SESSION_KEYS,
    "created_dttm AS requested_at",
    "answer.req_resp_id AS response_id",
    f"{millis_between('created_dttm', 'answer.created_dttm')} AS latency_ms",
)


def get_distinct_exchanges(messages: DataFrame) -> DataFrame:
    """Return deduplicated requests and responses, without the message body."""
    return (
        messages.where("msg_type IN ('REQUEST', 'RESPONSE')")
        .selectExpr(
            "req_resp_id",
            f"{OPERATION} AS operation",
            "session_id",
            "msg_type = 'REQUEST' AS is_request",
            "created_dttm",
            f"{HAS_ERROR} AS is_error",
        )
        .distinct()
    )


def pair_adjacent(exchanges: DataFrame) -> DataFrame:
    """Pair each request with the next message in its session, if that message is a response.

    `exchanges` is the output of `get_distinct_exchanges`.
    """
    messages = materialize_for_sampling(exchanges).selectExpr(
        "*", "struct(req_resp_id, is_request, created_dttm, is_error) AS own"
    )
    session_messages = with_neighbours(
        messages.where("session_id IS NOT NULL"),
        SESSION_KEYS,
        ["created_dttm", "req_resp_id"],
        "own",
    )
    return (
        session_messages.unionByName(
            messages.where("session_id IS NULL"), allowMissingColumns=True
        )
        .where("is_request")
        .selectExpr("*", "IF(following.is_request, NULL, following) AS answer")
        .selectExpr(*_PAIR_COLUMNS, "answer.is_error")
    )


def pair_within_interval(exchanges: DataFrame, interval: str) -> DataFrame:
    """Pair each request with the first response in its session within a SQL interval.

    `exchanges` is the output of `get_distinct_exchanges`.
    """
    paired = asof_join_forward(
        exchanges.where("is_request"),
        "created_dttm",
        exchanges.where("NOT is_request").select(
            *SESSION_KEYS, "created_dttm", "req_resp_id"
        ),
        ["created_dttm", "req_resp_id"],
        keys=SESSION_KEYS,
        within=interval,
        name="answer",
    )
    return paired.selectExpr(*_PAIR_COLUMNS, "answer IS NULL AS timed_out")


def expand_to_sessions(exchanges: DataFrame, subset: DataFrame) -> DataFrame:
    """Expand a `subset` of `exchanges` to include all messages in the same sessions."""
    sessions = subset.select(*SESSION_KEYS).distinct()
    session_messages = skew_join(
        exchanges, sessions, SESSION_KEYS, ["req_resp_id"], "left_semi"
    )
    return session_messages.unionByName(subset.where("session_id IS NULL"))


def compute_latency_percentiles(pairs: DataFrame) -> DataFrame:
    """Count answered requests and estimate p50, p95 and p99 latency per operation and day."""
    latencies = pairs.where("response_id IS NOT NULL").selectExpr(
        "operation", "CAST(requested_at AS DATE) AS log_date", "latency_ms"
    )
    return aggregate_by_key(
        latencies,
        ["operation", "log_date"],
        "count(*) AS pairs",
        f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY}) AS waits",
    ).selectExpr(
        "* EXCEPT (waits)",
        "waits[0] AS p50_ms",
        "waits[1] AS p95_ms",
        "waits[2] AS p99_ms",
    )


def summarize_errors(messages: DataFrame) -> DataFrame:
    """Summarize response errors per operation and day.

    Returns response and error counts, daily and rolling 7-day error rates, and the most frequent
    error number.
    """
    responses = messages.where("msg_type = 'RESPONSE'").selectExpr(
        "req_resp_id",
        f"{OPERATION} AS operation",
        "CAST(created_dttm AS DATE) AS log_date",
        f"{HAS_ERROR} AS failed",
        "IF(failed, message, NULL) AS complaint",
    )
    response_counts = (
        with_xml_fields(responses, "complaint", {"number": "**ERROR/Number"})
        .drop("complaint", "well_formed")
        .distinct()
        .groupBy("operation", "log_date", "failed", "number")
        .count()
    )
    daily_totals = aggregate_by_key(
        response_counts,
        ["operation", "log_date"],
        "sum(count) AS responses",
        "sum(IF(failed, count, 0)) AS errors",
        "min_by(number, struct(-count, number)) FILTER (WHERE number IS NOT NULL) AS top_error",
    )
    rolling_window = (
        "OVER (PARTITION BY operation ORDER BY unix_date(log_date) RANGE 6 PRECEDING)"
    )
    return daily_totals.selectExpr(
        "* EXCEPT (top_error)",
        "errors / responses AS error_share",
        f"sum(errors) {rolling_window} / sum(responses) {rolling_window} AS week_error_share",
        "top_error",
    )


def worth_keeping(messages: DataFrame, setup: DataFrame) -> DataFrame:
    """Return the messages whose context and type have the save flag enabled."""
    save_flags = get_code_rows(setup, "MSG_SAVE", "qualifier").where("code_value = 'Y'")
    enabled_types = save_flags.selectExpr(
        "code_id AS message_context", "qualifier AS msg_type"
    )
    return join_dimension(
        messages, enabled_types, ["message_context", "msg_type"], "left_semi"
    )
