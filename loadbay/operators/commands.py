"""Parse `Type|Value|Printer|` commands from log lines and print file headers."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.functions.text import render_template, is_in, quoted
from loadbay.functions.times import parse_log_timestamp, format_log_timestamp
from loadbay.operators.cartons import get_first_carton_per_number
from loadbay.operators.joins import join_dimension, skew_join

# Token in a print file's first line that marks it as a shipping label request.
LABEL_MARKER = "PPK_Label_2x4"

# Fall back to the arrival time when a command has no parseable timestamp.
STARTED_AT = "coalesce(command_time, received_dttm) AS started_at"


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse each log line into a status, timestamp and first three tokens, keeping duplicates.

    `raw_text` holds the payload for rejected lines and is null otherwise.
    """
    line_sql = "payload"
    for terminator in (r"\r", r"\n", r"\u0003"):
        line_sql = f"substring_index({line_sql}, '{terminator}', 1)"
    command_sql = "IF(gap > 0, substr(line, gap + 3), line)"
    # The generator blocks predicate pushdown, so filters on the tokens do not repeat the split.
    tokenize_sql = rf"""inline(array(struct(
        left(line, gap - 1) AS stamp, array_remove(split({command_sql}, r'\|'), '') AS tokens)))"""
    is_complete = "array_size(tokens) >= 3"
    is_known_type = is_in("get(tokens, 0)", codes.COMMAND_TYPES)
    return (
        feed.where("channel = 'LINE'")
        .selectExpr("*", f"{line_sql} AS line")
        .selectExpr("*", "instr(line, ' : ') AS gap")
        .selectExpr("feed_id", "received_dttm", "payload", tokenize_sql)
        .selectExpr(
            "feed_id",
            f"IF({is_complete}, IF({is_known_type}, 'ok', 'unknown'), 'short') AS status",
            f"{parse_log_timestamp('stamp')} AS command_time",
            f"IF({is_complete}, get(tokens, 0), NULL) AS command_type",
            f"IF({is_complete}, get(tokens, 1), NULL) AS command_value",
            "get(tokens, 2) AS printer",
            "received_dttm",
            "IF(status = 'ok', NULL, payload) AS raw_text",
        )
    )


def filter_commands_by_type(feed: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the accepted commands of the given types, keeping duplicates."""
    # A substring search is much cheaper than splitting and filters out most lines for rare types.
    contains_type = " OR ".join(f"instr(payload, '{name}|') > 0" for name in types)
    return parse_lines(feed.where(contains_type)).where(is_in("command_type", types))


def get_accepted_commands(
    feed: DataFrame, types: Sequence[str], *columns: str
) -> DataFrame:
    """Select feed_id and the SQL `columns` for accepted commands of `types`, deduplicated."""
    return (
        filter_commands_by_type(feed, types).selectExpr("feed_id", *columns).distinct()
    )


def get_print_commands(feed: DataFrame) -> DataFrame:
    """Return one row per print command, with printer, carton_number and command_time."""
    return get_accepted_commands(
        feed, [codes.PRINT], "printer", "command_value AS carton_number", "command_time"
    )


def get_requested_shipments(feed: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the distinct shipment ids referenced by commands of the given types."""
    return (
        filter_commands_by_type(feed, types)
        .selectExpr("command_value AS tc_shipment_id")
        .distinct()
    )


def is_list(delimiter: str) -> str:
    """Return a SQL predicate that checks whether command_value is a delimited list of cartons."""
    return f"contains(command_value, {quoted(delimiter)})"


def list_elements_sql(delimiter: str) -> str:
    """Return SQL that splits command_value into an array, ignoring one trailing delimiter."""
    pattern = re.escape(delimiter)
    trailing_pattern = quoted(pattern + r"\z")
    return f"split(regexp_replace(command_value, {trailing_pattern}, ''), {quoted(pattern)})"


def explode_carton_lists(commands: DataFrame, delimiter: str = ",") -> DataFrame:
    """Explode carton lists into rows; an empty element becomes null, or is dropped if last."""
    return (
        commands.where(is_list(delimiter))
        .selectExpr("feed_id", f"posexplode({list_elements_sql(delimiter)})")
        .selectExpr("feed_id", "pos + 1 AS seq_no", "nullif(col, '') AS carton_number")
    )


def with_carton(
    df: DataFrame, row_id: Sequence[str], cartons: DataFrame, *columns: str
) -> DataFrame:
    """Add lpn_id and `columns` from the first outbound carton matching each row's carton_number."""
    lookup = get_first_carton_per_number(cartons, *columns).withColumnRenamed(
        "tc_lpn_id", "carton_number"
    )
    return skew_join(df, lookup, ["carton_number"], row_id)


def with_subject(
    commands: DataFrame, cartons: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Prepare commands for queueing: add the subject (carton or shipment) and whether it exists."""
    classified = commands.selectExpr(
        "feed_id",
        "command_type",
        "command_value",
        f"IF({is_in('command_type', codes.SHIPMENT_COMMANDS)}, 'shipment', 'carton') AS subject",
        f"IF(command_type = '{codes.PRINT}', printer, NULL) AS printer",
        STARTED_AT,
    )
    carton_keys = cartons.selectExpr(
        "'carton' AS subject", "tc_lpn_id AS command_value", "lpn_id"
    )
    subjects = carton_keys.union(
        shipments.selectExpr("'shipment'", "tc_shipment_id", "shipment_id")
    )
    command_values = commands.select("command_value")
    referenced = join_dimension(
        subjects, command_values, "command_value", "left_semi", ["lpn_id"]
    )
    lookup = referenced.selectExpr(
        "subject", "command_value", "true AS is_known"
    ).distinct()
    joined = skew_join(classified, lookup, ["subject", "command_value"], ["feed_id"])
    return joined.fillna({"is_known": False})


def parse_spooled_lines(routed_files: DataFrame) -> DataFrame:
    """Apply `parse_lines` to the log lines generated by `route_print_files`."""
    command_files = routed_files.where("route = 'command'")
    return parse_lines(
        command_files.selectExpr("*", "'LINE' AS channel", "log_line AS payload")
    )


def route_print_files(feed: DataFrame) -> DataFrame:
    """Deduplicate print files and set `command` if the header names a carton, else `content`."""
    header_sql = r"substring_index(substring_index(payload, '\n', 1), '\r', 1)"
    tokens_sql = rf"array_remove(split({header_sql}, r'[| \t]'), '')"
    command_sql = render_template(codes.PRINT + "|{carton_number}|{source_name}|")
    return (
        feed.where("channel = 'SPOOL'")
        .selectExpr("*", f"{tokens_sql} AS tokens")
        .selectExpr(
            "*",
            f"IF(get(tokens, 1) = '{LABEL_MARKER}', get(tokens, 2), NULL) AS carton_number",
        )
        .selectExpr(
            "feed_id",
            "IF(carton_number IS NULL, 'passthrough', 'command') AS route",
            "carton_number",
            f"IF(carton_number IS NULL, NULL, {command_sql}) AS command",
            f"{format_log_timestamp('received_dttm')} || ' : ' || command AS log_line",
            "source_name",
            "received_dttm",
            "IF(carton_number IS NULL, payload, NULL) AS content",
        )
        .distinct()
    )
