"""Streaming jobs over carrier messages that track unanswered requests and carton label state."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import documents, traffic
from loadbay.operators.responses import parse_carton_responses
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import CARRIER_MESSAGES, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse
from loadbay.streaming.runner import (
    deduplicate_across_batches,
    merge_aggregates,
    run_stream,
)

RESPONSE_TIMEOUT = "INTERVAL 60 SECONDS"

SEEN_EXCHANGES = Table(
    "seen_exchanges",
    ("req_resp_id",),
    """req_resp_id bigint, operation string, session_id bigint, is_request boolean,
    created_dttm timestamp_ntz""",
    dated_by="created_dttm",
)

REQUEST_MATCHES = Table(
    "request_matches",
    ("request_id",),
    """request_id bigint, operation string, session_id bigint, requested_at timestamp_ntz,
    response_id bigint, latency_ms bigint, timed_out boolean""",
)

UNANSWERED_REQUESTS = Table(
    "unanswered_requests",
    ("request_id",),
    "request_id bigint, operation string, session_id bigint, requested_at timestamp_ntz",
)

SEEN_CARTON_EVENTS = Table(
    "seen_carton_events",
    ("req_resp_id", "seq_no"),
    """req_resp_id bigint, seq_no int, created_dttm timestamp_ntz, outcome string,
    is_cancel boolean, is_recovery boolean, carton_number string, ship_via string,
    tracking_nbr string, label_url string""",
    dated_by="created_dttm",
)

_EVENT_ORDER_TYPE = "struct<created_dttm timestamp_ntz, is_recovery boolean, req_resp_id bigint, seq_no int>"

CARTON_STANDINGS = Table(
    "carton_standings",
    ("carton_number",),
    f"""carton_number string, creates bigint, cancels bigint,
    last_event {_EVENT_ORDER_TYPE}, last_cancel {_EVENT_ORDER_TYPE},
    last_label struct<place: {_EVENT_ORDER_TYPE}, label_url: string, ship_via: string>,
    last_tracking struct<place: {_EVENT_ORDER_TYPE}, tracking_nbr: string>""",
)


def request_response_join_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Match each request to its first response within a minute and record unanswered requests.

    A stream-stream join would pair every request in a busy session with every response, and drop
    late rows. Instead, each batch's sessions are rematched around the batch's timestamps, so a
    late-arriving response removes its request from the unanswered table.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    seen = warehouse.stored(SEEN_EXCHANGES)
    matches = warehouse.stored(REQUEST_MATCHES)
    unanswered = warehouse.stored(UNANSWERED_REQUESTS)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        new_exchanges = deduplicate_across_batches(
            seen, traffic.get_distinct_exchanges(batch), batch_label
        )
        if matches.is_new():
            pairs = traffic.pair_within_interval(new_exchanges, RESPONSE_TIMEOUT)
        else:
            # Rematch only requests close in time to a new row, against all candidate responses.
            requests = traffic.expand_to_sessions(
                seen.around(new_exchanges, RESPONSE_TIMEOUT), new_exchanges
            ).where("is_request")
            requests = materialize(requests)
            candidates = traffic.expand_to_sessions(
                seen.around(requests, RESPONSE_TIMEOUT), requests
            )
            exchanges = requests.unionByName(candidates.where("NOT is_request"))
            pairs = traffic.pair_within_interval(exchanges, RESPONSE_TIMEOUT)
        pairs = matches.merge(pairs, batch_label)
        answered = unanswered.matching(pairs.where("NOT timed_out"))
        changes = pairs.where("timed_out").unionByName(
            answered, allowMissingColumns=True
        )
        unanswered.merge(changes, batch_label, delete_when="timed_out IS NULL")

    run_stream(
        warehouse,
        "request_response",
        warehouse.arriving(CARRIER_MESSAGES),
        process_batch,
        every,
    )
    return matches.read().drop("requested_at")


def label_state_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain each carton's label and active or cancelled status from carrier responses.

    Responses may arrive out of order. Unparseable responses are quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    seen = warehouse.stored(SEEN_CARTON_EVENTS)
    carton_states = warehouse.stored(CARTON_STANDINGS)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        parsed = materialize(parse_carton_responses(batch))
        malformed = parsed.where("outcome = 'unreadable'")
        new_events, _ = run_concurrently(
            spark,
            lambda: deduplicate_across_batches(
                seen, parsed.where("outcome = 'ok'"), batch_label
            ),
            lambda: quarantine(warehouse, CARRIER_MESSAGES, malformed, "outcome"),
        )
        merge_aggregates(
            carton_states,
            documents.aggregate_events(new_events),
            documents.EVENT_AGGREGATES,
            batch_label,
        )

    stream = warehouse.arriving(CARRIER_MESSAGES).where("msg_type = 'RESPONSE'")
    run_stream(warehouse, "label_state", stream, process_batch, every)
    return documents.derive_current_state(carton_states.read()).drop("ship_via")
