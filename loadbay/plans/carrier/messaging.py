"""Carrier request outbox, persistent message log, and id allocation for both.

Session, request and group ids share one sequence. A job reserves a range before using any ids, so
an interrupted run can leave gaps but never causes duplicate ids.
"""

import logging
from contextlib import ExitStack, suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions.times import timestamp_literal
from loadbay.operators.ordering import max_id_offset, with_surrogate_ids
from loadbay.operators.requests import Namespaces, build_soap_envelope
from loadbay.operators.traffic import worth_keeping
from loadbay.plans.pending import QueueConsumer
from loadbay.sources import stored
from loadbay.sources.folders import Folder
from loadbay.sources.locks import LockBusyError
from loadbay.sources.schemas import Table
from loadbay.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Many jobs write to the outbox and the log, so they wait for locks instead of failing fast.
LOCK_TIMEOUT_SECONDS = 3600

# Directory of empty marker files, each named after the upper bound of a reserved id range.
RESERVED_NUMBERS = "_message_numbers"

OUTBOX = Table(
    "outbox",
    ("message_context", "request_key"),
    """message_context string, request_key string, req_resp_id bigint, session_id bigint,
    message string, created_dttm timestamp_ntz""",
)

# `origin` is part of the key so outbox request ids cannot collide with exported message ids.
MESSAGE_LOG = Table(
    "message_log",
    ("req_resp_id", "origin"),
    """req_resp_id bigint, message_context string, msg_type string, session_id bigint,
    message string, created_dttm timestamp_ntz, msg_group_id bigint, new_group boolean,
    origin string""",
)

ASSIGNED_SESSIONS = Table(
    "assigned_sessions", ("req_resp_id",), "req_resp_id bigint, session_id bigint"
)


class SendOptions(NamedTuple):
    """Options for sending requests; all but `as_of` and `namespaces` override command defaults."""

    as_of: datetime
    namespaces: Namespaces
    ship_via: str | None = None
    session_id: int | None = None
    delimiter: str = ","

    def in_session(self, requests: DataFrame) -> DataFrame:
        """Override each request's session id with the configured one, if set."""
        if self.session_id is None:
            return requests
        return requests.withColumn("session_id", F.lit(self.session_id).cast("long"))


def message_log_append(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append carrier messages to the message log where the setup table enables logging.

    Returns the logged messages. Messages without a group id are assigned a new one.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    message_log = warehouse.stored(MESSAGE_LOG)
    loggable = worth_keeping(warehouse.messages, warehouse.setup).distinct()
    with warehouse.lock(MESSAGE_LOG.name, LOCK_TIMEOUT_SECONDS):
        new_messages = message_log.unseen(
            loggable.selectExpr(
                "*", "msg_group_id IS NULL AS new_group", "'traffic' AS origin"
            )
        )
        base_id = _reserve_message_numbers(
            warehouse, warehouse.messages.where("msg_group_id IS NULL")
        )
        with_group_ids = with_surrogate_ids(
            new_messages.where("new_group"), "msg_group_id", ["req_resp_id"], base_id
        )
        message_log.append(
            new_messages.where("NOT new_group").unionByName(with_group_ids)
        )
    return message_log.read().where("origin = 'traffic'").drop("origin")


def session_id_assign(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign a session id to each carrier request that lacks one; ids are stable across runs."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    table = warehouse.stored(ASSIGNED_SESSIONS)
    requests = (
        warehouse.messages.where("msg_type = 'REQUEST'")
        .selectExpr(
            "req_resp_id",
            "session_id AS given_session_id",
            "session_id IS NULL AS assigned",
        )
        .distinct()
    )
    without_session = requests.where("assigned")
    with warehouse.lock(ASSIGNED_SESSIONS.name, LOCK_TIMEOUT_SECONDS):
        unassigned = table.unseen(without_session)
        table.append(
            with_surrogate_ids(
                unassigned,
                "session_id",
                ["req_resp_id"],
                _reserve_message_numbers(warehouse, unassigned),
            )
        )
    with_session = requests.where("NOT assigned").selectExpr(
        "*", "given_session_id AS session_id"
    )
    return with_session.unionByName(without_session.join(table.read(), "req_resp_id"))


def send_requests(
    warehouse: Warehouse,
    context: str,
    requests: DataFrame,
    key: str,
    as_of: datetime,
    namespaces: Namespaces,
) -> None:
    """Wrap requests in SOAP envelopes, append them to the outbox and log them.

    `requests` must have `payload` and `session_id` columns. `key` is a SQL expression for the
    idempotency key; requests that were already sent are skipped.
    """
    outbox = warehouse.stored(OUTBOX)
    keyed_requests = requests.selectExpr(
        f"'{context}' AS message_context",
        f"CAST({key} AS STRING) AS request_key",
        "session_id AS own_session",
        "payload",
    )
    with warehouse.lock(_get_outbox_lock_name(context), LOCK_TIMEOUT_SECONDS):
        base_id = _reserve_message_numbers(warehouse, keyed_requests, "own_session")
        new_requests = with_surrogate_ids(
            outbox.unseen(keyed_requests), "req_resp_id", ["request_key"], base_id
        )
        outbox.append(
            new_requests.selectExpr(
                "*",
                "coalesce(own_session, req_resp_id) AS session_id",
                f"{timestamp_literal(as_of)} AS created_dttm",
            ).withColumn("message", build_soap_envelope(context, namespaces))
        )
    _compact_outbox(warehouse)
    try:
        _log_sent_requests(warehouse)
    except Exception:
        logger.exception(
            "requests were sent but could not be logged; the next send catches up"
        )


def _get_outbox_lock_name(context: str) -> str:
    return f"{OUTBOX.name}_{context.replace(' ', '_')}"


def _compact_outbox(warehouse: Warehouse) -> None:
    """Compact outbox commits unless another job is sending; that job compacts when it finishes."""
    if len((outbox := warehouse.stored(OUTBOX)).commits()) < stored.COMMITS_PER_BUNDLE:
        return
    with suppress(LockBusyError), ExitStack() as locks:
        for context in codes.CONTEXTS:
            locks.enter_context(warehouse.lock(_get_outbox_lock_name(context)))
        outbox.tidy()


def _log_sent_requests(warehouse: Warehouse) -> None:
    """Log sent requests incrementally, reading only the outbox commits not yet logged."""
    with warehouse.lock(MESSAGE_LOG.name, LOCK_TIMEOUT_SECONDS):
        consumer = QueueConsumer(warehouse, MESSAGE_LOG.name)
        message_log = warehouse.stored(MESSAGE_LOG)
        entries = consumer.take(OUTBOX).selectExpr(
            "*",
            "'REQUEST' AS msg_type",
            "req_resp_id AS msg_group_id",
            "true AS new_group",
            "'outbox' AS origin",
        )
        if consumer:
            message_log.add_new(worth_keeping(entries, warehouse.setup))
            message_log.tidy()
            consumer.acknowledge()


def _reserve_message_numbers(
    warehouse: Warehouse, df: DataFrame, used_id_expr: str = "0L"
) -> int:
    """Reserve an id range for `df` above all `used_id_expr` values; return its exclusive start."""
    reservations = Folder(warehouse.spark, f"{warehouse.store_dir}/{RESERVED_NUMBERS}")

    def get_max_reserved_id() -> int:
        return max(map(int, reservations.names()), default=0)

    # Parquet statistics let this filter skip exported files with no ids above the high-water mark.
    id_columns = ("req_resp_id", "session_id", "msg_group_id")
    high_water_mark = get_max_reserved_id()
    new_messages = warehouse.messages.where(
        " OR ".join(f"{name} > {high_water_mark}" for name in id_columns)
    )
    used_ids = new_messages.selectExpr(
        f"greatest({', '.join(id_columns)}) AS number", "0L AS wanted"
    )
    used_ids = used_ids.union(df.selectExpr(used_id_expr, "1L"))
    max_used_id, row_count = used_ids.selectExpr(
        "coalesce(max(number), 0)", "coalesce(sum(wanted), 0)"
    ).first()
    with warehouse.lock(RESERVED_NUMBERS, LOCK_TIMEOUT_SECONDS):
        base_id = max(max_used_id, get_max_reserved_id())
        reservations.touch(str(base_id + max_id_offset(df, row_count)))
    return base_id
