"""Jobs that parse logged ship notices into references, lines and totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import notices
from loadbay.operators.joins import filter_by_keys
from loadbay.plans.notices.readings import (
    read_notice_log,
    quarantine_unreadable,
    parse_notices_cached,
)
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import ASN_MESSAGES, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

NOTICE_LINES = Table(
    "asn_lines",
    ("message_id", "seq_no"),
    """message_id bigint, seq_no int, msg_type string, tc_shipment_id string,
    carton_number string, item_name string, order_number string, shipped_qty int""",
    partition_by="msg_type",
)


def asn_reference_backfill(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    message_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill shipment references missing from the log by parsing the notice bodies.

    Returns every message, or those in `message_ids`, with its reference and an outcome: 'kept',
    'filled', 'no_id' or 'error'. Unreadable bodies are quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    log_df = filter_by_keys(read_notice_log(warehouse), "message_id", message_ids)
    parsed_df = parse_notices_cached(warehouse, log_df.where(notices.NEEDS_REFERENCE))
    quarantine_unreadable(warehouse, parsed_df)
    unchanged_df = notices.get_unchanged_references(log_df)
    return unchanged_df.union(parsed_df.select(unchanged_df.columns))


def asn_lines(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the ship notices into a stored table of lines, partitioned by notice type.

    Returns that table. Malformed bodies are quarantined and produce no lines.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    parsed_df = materialize(
        notices.parse_notices(warehouse.notices, with_names=True).distinct()
    )
    table = warehouse.stored(NOTICE_LINES)
    run_concurrently(
        spark,
        lambda: table.add_new(notices.flatten_lines(parsed_df)),
        lambda: quarantine(
            warehouse, ASN_MESSAGES, parsed_df.where("status = 'malformed'"), "status"
        ),
    )
    return table.read()


def asn_message_totals(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each ship notice's status, with carton and quantity totals for valid notices."""
    return notices.compute_message_totals(
        Warehouse(spark, export_dir, store_dir).notices
    )
