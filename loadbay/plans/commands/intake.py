"""Ingestion jobs for raw command lines and print files."""

from pyspark.sql import DataFrame, SparkSession

from loadbay import codes
from loadbay.functions.text import encode_folder_name
from loadbay.operators import commands
from loadbay.plans.together import run_concurrently
from loadbay.sources import text_files
from loadbay.sources.folders import Folder
from loadbay.sources.problems import record_errors, build_error_entries, quarantine
from loadbay.sources.schemas import COMMAND_FEED, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

# Text log line IDs are hashes. Including the command in the key prevents data loss on a collision.
COMMANDS = Table(
    "commands",
    ("feed_id", "command_type", "command_value", "printer"),
    """feed_id bigint, command_time timestamp_ntz, command_type string, command_value string,
    printer string, received_dttm timestamp_ntz, command_day date""",
    partition_by="command_day",
    many_partitions=True,
)

SPOOL_COMMANDS = Table(
    "spool_commands", ("feed_id",), "feed_id bigint, log_line string"
)

PASSTHROUGH_FILES = Table(
    "passthrough_files",
    ("feed_id",),
    "feed_id bigint, source_name string, content binary, queue string",
    partition_by="queue",
    many_partitions=True,
)

# Store subdirectory containing the text logs of spooled commands.
COMMAND_LOG = "command_log"


def command_log_ingest(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    logs_dir: str | None = None,
) -> DataFrame:
    """Parse command lines from the feed and the text logs in `logs_dir` into a table.

    Returns every line with its status. Valid commands are stored partitioned by day; short and
    unrecognized lines are quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    lines = materialize(
        commands.parse_lines(read_feed_with_logs(warehouse, logs_dir)).distinct()
    )
    day_expr = "CAST(coalesce(command_time, received_dttm) AS DATE) AS command_day"
    valid_commands = lines.where("status = 'ok'").selectExpr("*", day_expr)
    run_concurrently(
        spark,
        lambda: warehouse.stored(COMMANDS).add_new(valid_commands),
        lambda: quarantine(
            warehouse, COMMAND_FEED, lines.where("status != 'ok'"), "status"
        ),
    )
    return lines.drop("received_dttm", "raw_text")


def spool_file_routing(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    spool_dir: str | None = None,
) -> DataFrame:
    """Convert print files with a carton number header to print commands; pass the rest through.

    Reads files from the feed and from `spool_dir`. Commands are appended to a text log, and other
    files are stored byte for byte, partitioned by print queue. Hidden files, which Spark skips
    because a name in their path starts with an underscore or a dot, are recorded as errors.
    """
    files = route_spool(Warehouse(spark, export_dir, store_dir), spool_dir)
    return files.drop("source_name", "received_dttm", "content")


def read_feed_with_logs(warehouse: Warehouse, logs_dir: str | None) -> DataFrame:
    """Return the command feed, unioned with the text log lines under `logs_dir` if provided."""
    if logs_dir is None:
        return warehouse.feed
    lines = text_files.read_log_lines(warehouse.spark.read, logs_dir)
    return warehouse.feed.unionByName(text_files.log_lines_to_feed(lines))


def route_spool(warehouse: Warehouse, spool_dir: str | None) -> DataFrame:
    """Run `route_files` on the print files in the feed and, if provided, under `spool_dir`."""
    feed, spark = warehouse.feed, warehouse.spark
    if spool_dir is not None:
        hidden_files = spark.createDataFrame(
            zip(Folder(spark, spool_dir).hidden()), "path string"
        )
        record_errors(
            warehouse,
            "spool_file_routing",
            build_error_entries(hidden_files, "file", "path", "'hidden'"),
        )
        files = text_files.read_whole_files(spark.read, spool_dir)
        feed = feed.unionByName(
            text_files.build_spool_feed(files, text_files.list_file_uris(files))
        )
    return route_files(warehouse, feed)


def route_files(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Route the feed's print files with `route_print_files`, then store and return the result."""
    files = materialize(commands.route_print_files(feed))
    passthrough_files = files.where("route = 'passthrough'").selectExpr(
        "*", f"{encode_folder_name('source_name')} AS queue"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.stored(PASSTHROUGH_FILES).add_new(passthrough_files),
        lambda: _append_command_log(warehouse, files.where("route = 'command'")),
    )
    return files


def carton_list_split(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode the comma-separated lists in multi-carton create commands and look up each carton."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    create_commands = commands.get_accepted_commands(
        warehouse.feed, [codes.CREATE], "command_value"
    )
    exploded_df = commands.explode_carton_lists(create_commands)
    joined_df = commands.with_carton(
        exploded_df, ["feed_id", "seq_no"], warehouse.cartons
    )
    return joined_df.select(*exploded_df.columns, "lpn_id")


def _append_command_log(warehouse: Warehouse, routed_commands: DataFrame) -> None:
    """Store and log new commands, backfilling any log files missed by an interrupted run."""
    spool_table = warehouse.stored(SPOOL_COMMANDS)
    spool_table.add_new(routed_commands)
    log_folder = Folder(warehouse.spark, f"{warehouse.store_dir}/{COMMAND_LOG}")
    logged_commits = set(log_folder.names())
    for commit in spool_table.commits():
        if commit.name not in logged_commits:
            staging_name = log_folder.new_name("_draft")
            spool_table.rows_of(commit).select("log_line").write.text(
                log_folder / staging_name
            )
            log_folder.publish(staging_name, commit.name)
