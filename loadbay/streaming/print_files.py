"""Process print files as they arrive in the command feed or a spool directory."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.commands import STARTED_AT, parse_spooled_lines
from loadbay.plans.commands.intake import PASSTHROUGH_FILES, route_files
from loadbay.plans.commands.printers import process_new_and_waiting_prints
from loadbay.plans.together import run_concurrently
from loadbay.sources import text_files
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import COMMAND_FEED, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse, create_stream_reader
from loadbay.streaming.runner import list_batch_files, run_stream

# Separate streams read the feed and the spool directory; this lock serializes their batches.
SPOOL_LOCK = "spool"
SPOOL_LOCK_TIMEOUT_SECONDS = 3600

# The decision made on arrival for each file with a carton header.
HEADED_FILES = Table(
    "headed_files",
    ("feed_id",),
    """feed_id bigint, route string, printer string, carton_number string, ship_via string,
    label_action string, label_url string""",
)


def print_file_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
    spool_dir: str | None = None,
) -> DataFrame:
    """Route each file once: carton files get a print decision, others pass through to the printer.

    Reads print files from the feed or, if `spool_dir` is set, files moved into its queue
    subdirectories, where names starting with "_" or "." are treated as incomplete. A carton file is
    logged as a command and gets a print order, or a follow-up command if it needs the carrier;
    later batches and `queued_command_job` then create the order once the label arrives. A file with
    an invalid command is marked 'refused' and quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        if spool_dir is not None:
            batch = text_files.build_spool_feed(
                materialize(batch), list_batch_files(warehouse, batch_label)
            )
        with warehouse.lock(SPOOL_LOCK, SPOOL_LOCK_TIMEOUT_SECONDS):
            _process_print_files(
                warehouse, parse_spooled_lines(route_files(warehouse, batch))
            )

    if spool_dir is None:
        feed_stream = warehouse.arriving(COMMAND_FEED).where("channel = 'SPOOL'")
        run_stream(warehouse, "fed_print_files", feed_stream, process_batch, every)
    else:
        spool_stream = text_files.read_whole_files(
            create_stream_reader(spark), spool_dir
        )
        run_stream(warehouse, "spooled_print_files", spool_stream, process_batch, every)
    passthrough_files = warehouse.read(PASSTHROUGH_FILES).selectExpr(
        "feed_id",
        "'passthrough' AS route",
        "source_name AS printer",
        "nullif(string(content), '') AS content",
    )
    return warehouse.read(HEADED_FILES).unionByName(
        passthrough_files, allowMissingColumns=True
    )


def _process_print_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Process new carton files. Files are recorded last, and all earlier writes are idempotent."""
    processed_files = warehouse.stored(HEADED_FILES)
    lines = materialize(processed_files.unseen(lines))
    invalid_lines = lines.where("status != 'ok'")
    prints = lines.where("status = 'ok'").selectExpr(
        "feed_id", "command_value AS carton_number", "printer", STARTED_AT
    )
    actions, _ = run_concurrently(
        warehouse.spark,
        lambda: process_new_and_waiting_prints(warehouse, prints),
        lambda: quarantine(warehouse, COMMAND_FEED, invalid_lines, "status"),
    )
    accepted = actions.join(prints, "feed_id", "left_semi").selectExpr(
        "*", "'command' AS route"
    )
    rejected = invalid_lines.selectExpr("feed_id", "'refused' AS route")
    processed_files.append(accepted.unionByName(rejected, allowMissingColumns=True))
    processed_files.tidy()
