"""Build a chronological audit trail for each carton number from all event sources."""

from functools import reduce

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.functions.text import is_in
from loadbay.functions.times import to_micros
from loadbay.operators import commands
from loadbay.operators.joins import join_dimension
from loadbay.operators.ordering import with_rank
from loadbay.sources.scratch import materialize


def build_scan_entries(scans: DataFrame, cartons: DataFrame) -> DataFrame:
    """Build entries for scans of known cartons; other `ref_field_1` values are not carton numbers."""
    carton_scans = scans.withColumnRenamed("ref_field_1", "carton_number")
    entries = _build_entries(
        carton_scans, "'scan'", "scan_id", "mod_date_time", "nullif(menu_optn_name, '')"
    )
    known_cartons = cartons.selectExpr("tc_lpn_id AS carton_number")
    return join_dimension(
        entries, known_cartons, "carton_number", "left_semi", ["source_id"]
    )


def build_command_entries(feed: DataFrame) -> DataFrame:
    """Build entries for accepted carton commands, exploding creates to one row per listed carton."""
    is_shipment_command = is_in("command_type", codes.SHIPMENT_COMMANDS)
    is_create = f"command_type = '{codes.CREATE}'"
    carton_numbers = f"IF({is_create}, array_remove({commands.list_elements_sql(',')}, ''), array(command_value))"
    carton_commands = (
        commands.parse_lines(feed)
        .where(f"status = 'ok' AND NOT {is_shipment_command}")
        .selectExpr(
            "*", commands.STARTED_AT, f"explode({carton_numbers}) AS carton_number"
        )
    )
    return _build_entries(
        carton_commands, "'command'", "feed_id", "started_at", "command_type"
    )


def build_print_file_entries(feed: DataFrame) -> DataFrame:
    """Build entries for print files whose header contains a carton number."""
    print_files = commands.route_print_files(feed)
    return _build_entries(
        print_files, "'print_file'", "feed_id", "received_dttm", "source_name"
    )


def build_response_entries(responses: DataFrame) -> DataFrame:
    """Build entries for carrier responses from `parse_carton_responses` and `label_answers`."""
    source_expr = "IF(is_cancel, 'cancel', IF(is_recovery, 'get_label', 'create'))"
    return _build_entries(
        responses, source_expr, "req_resp_id", "created_dttm", "outcome"
    )


def build_label_entries(docs: DataFrame) -> DataFrame:
    """Build entries for label documents, including voided ones."""
    labels = docs.where(f"doc_type = '{codes.LABEL_DOC}'")
    carton_labels = labels.withColumnRenamed("object_id", "carton_number")
    return _build_entries(carton_labels, "'label'", "doc_id", "created_dttm", "doc_url")


def build_notice_entries(notices: DataFrame) -> DataFrame:
    """Build one entry per carton in each ship notice's `numbers` array."""
    carton_notices = notices.selectExpr("*", "explode(numbers) AS carton_number")
    return _build_entries(
        carton_notices, "'notice'", "message_id", "created_dttm", "reference_id"
    )


def trails(*entries: DataFrame) -> DataFrame:
    """Deduplicate entries and rank them per carton by time (nulls last), source and id."""
    order_by = ["undated", "moment", "source", "source_id"]
    deduplicated = materialize(
        reduce(DataFrame.unionByName, entries).distinct()
    ).selectExpr(
        "*",
        "event_time IS NULL AS undated",
        f"coalesce({to_micros('event_time')}, 0) AS moment",
    )
    return with_rank(
        deduplicated, "place", ["carton_number"], order_by, ["source_id"]
    ).selectExpr(
        "carton_number",
        "source",
        "source_id",
        "int(place) AS seq_no",
        "event_time",
        "detail",
    )


def _build_entries(
    df: DataFrame, source_expr: str, id_expr: str, time_expr: str, detail_expr: str
) -> DataFrame:
    return df.where("carton_number IS NOT NULL").selectExpr(
        "carton_number",
        f"{source_expr} AS source",
        f"{id_expr} AS source_id",
        f"{time_expr} AS event_time",
        f"{detail_expr} AS detail",
    )
