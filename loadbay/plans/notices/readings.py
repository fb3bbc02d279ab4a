"""Persistent cache of parsed ship notices, so that an unchanged body is parsed only once.

Log columns are not cached, since later exports fill in result codes and references: those are
always read from the current row. A cache entry stays valid while its notice is in the same file,
so the body is not even scanned. If the file changes, the entry is revalidated by the body's digest.
"""

from functools import reduce

from pyspark.sql import DataFrame

from loadbay.operators import notices
from loadbay.operators.grouping import last_by
from loadbay.operators.joins import pick_by_id
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import ASN_MESSAGES, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.stored import StoredTable
from loadbay.sources.warehouse import Warehouse

# Serializes cache access, so that concurrent checks never parse the same notice twice.
READINGS_LOCK = "notices"
READINGS_LOCK_TIMEOUT_SECONDS = 3600

NOTICE_READINGS = Table(
    "notice_bodies",
    ("message_id",),
    """message_id bigint, file struct<written: bigint, name: bigint>, digest binary,
    has_asn boolean, first_shipment string, status string, cartons bigint, quantity bigint,
    raw_text string""",
)

_FILE_EXPR = """struct(unix_micros(_metadata.file_modification_time) AS written,
                  xxhash64(_metadata.file_path, _metadata.file_size) AS name) AS file"""
_DIGEST_EXPR = "unhex(sha2(concat_ws(' ', msg_type, xml_body), 256)) AS digest"


def read_notice_log(warehouse: Warehouse) -> DataFrame:
    """Read the logged messages, adding each one's source `file` and body `digest`."""
    return warehouse.notices.selectExpr("*", _FILE_EXPR, _DIGEST_EXPR)


def parse_notices_cached(warehouse: Warehouse, candidates_df: DataFrame) -> DataFrame:
    """Deduplicate and parse the notices in a subset of `read_notice_log`, resolving references."""
    cache_table = warehouse.stored(NOTICE_READINGS)
    log_df = read_notice_log(warehouse)
    notices_df = materialize(
        _deduplicate_messages(
            candidates_df.where(notices.IS_NOTICE), *notices.LOG_COLUMNS
        )
    )
    with warehouse.lock(READINGS_LOCK, READINGS_LOCK_TIMEOUT_SECONDS):
        cached_dfs, uncached_df = (
            ([], notices_df)
            if cache_table.is_new()
            else _validate_cached_readings(cache_table, log_df, notices_df)
        )
        for messages_df in pick_by_id(log_df, uncached_df, "message_id"):
            # New notices cluster in the log's last few files, so repartition to parse in parallel.
            parsed_df = notices.with_body_columns(messages_df.repartition("message_id"))
            cached_dfs.append(
                cache_table.merge(
                    _deduplicate_messages(parsed_df, "digest", *notices.BODY_COLUMNS)
                )
            )
    parsed_bodies_df = reduce(
        DataFrame.unionByName, cached_dfs, NOTICE_READINGS.empty(warehouse.spark)
    )
    return notices.with_reference(
        notices_df.join(parsed_bodies_df.drop("file", "digest"), "message_id")
    )


def quarantine_unreadable(
    warehouse: Warehouse, parsed_df: DataFrame, also: str = "false"
) -> None:
    """Quarantine notices with a reference backfill error, or that match the `also` predicate."""
    reason_expr = "IF(status = 'malformed', 'malformed', 'no_asn')"
    # An error implies NOT has_asn; the redundant predicate is pushed down below the join.
    unreadable_df = parsed_df.where(f"(NOT has_asn AND outcome = 'error') OR {also}")
    quarantine(warehouse, ASN_MESSAGES, unreadable_df, reason_expr)


def get_notices_with_references(warehouse: Warehouse) -> DataFrame:
    """Return the notice table with references backfilled from the parse cache."""
    parsed_bodies_df = warehouse.stored(NOTICE_READINGS).read().drop("file")
    log_df = read_notice_log(warehouse).selectExpr("*", "reference_id AS as_logged")
    resolved_df = notices.with_reference(
        log_df.join(parsed_bodies_df, ["message_id", "digest"], "left")
    )
    reference_expr = "IF(status IS NULL, as_logged, reference_id) AS reference_id"
    return resolved_df.selectExpr("* EXCEPT (reference_id)", reference_expr).select(
        *ASN_MESSAGES.columns
    )


def _validate_cached_readings(
    cache_table: StoredTable, log_df: DataFrame, notices_df: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Return the valid cache entries for `notices_df`, and the message ids of the cache misses.

    Entries for notices that moved to a new file with an unchanged body are updated with that file.
    """
    locations_df = notices_df.selectExpr("message_id", "file AS logged_in")
    cache_lookup_df = materialize(
        locations_df.join(cache_table.near(notices_df), "message_id", "left")
    )
    cached_dfs = [cache_lookup_df.where("file = logged_in").drop("logged_in")]
    uncached_df = cache_lookup_df.where("file IS NULL").select("message_id")
    moved_df = cache_lookup_df.where("file != logged_in").drop("file", "logged_in")
    if moved_df.isEmpty():
        return cached_dfs, uncached_df
    revalidated_dfs = [
        cache_table.merge(
            moved_df.join(
                _deduplicate_messages(messages_df, "digest"), ["message_id", "digest"]
            )
        )
        for messages_df in pick_by_id(log_df, moved_df, "message_id")
    ]
    changed_df = moved_df.join(
        reduce(DataFrame.union, revalidated_dfs), "message_id", "left_anti"
    )
    return cached_dfs + revalidated_dfs, uncached_df.union(
        changed_df.select("message_id")
    )


def _deduplicate_messages(messages_df: DataFrame, *columns: str) -> DataFrame:
    return last_by(messages_df, ["message_id"], "file", ["file", *columns])
