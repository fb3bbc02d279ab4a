"""Scheduled maintenance pass that updates the full shipment history."""

from collections.abc import Sequence
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import DEFAULT_AS_OF, timestamp_literal
from loadbay.operators import history
from loadbay.operators.joins import create_keys_df
from loadbay.operators.notices import with_notice_sums
from loadbay.operators.shipments import SHIPMENT, invoice_records
from loadbay.plans.notices.checks import compute_notice_sums
from loadbay.plans.together import run_concurrently
from loadbay.sources.schemas import SHIPMENT_HISTORY, Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

HISTORY_LOCK = "history"

# A shipment is closed once and invoiced once, so this key deduplicates events across runs.
EXPORT_EVENTS = Table(
    "export_events",
    (SHIPMENT, "event_type"),
    "tc_shipment_id string, event_type string, seq_no int, event_time timestamp_ntz",
)

CATCH_UP_PASSES = Table(
    "catch_up_passes",
    ("as_of", "pass_number"),
    "as_of timestamp_ntz, pass_number int, rows_changed bigint",
)


def history_maintenance_pass(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    shipments: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert, rebuild, invoice, verify and refresh history rows, in that order, in one run.

    Returns the updated history, limited to `shipments` if provided. Also stores missing notice
    references, queues export events and records errors. Fails if another history job is running.
    A second pass can advance a shipment further, so `as_of` is the idempotency key: a rerun
    returns the original result. With `strict`, a carton mismatch stays at status 82.
    """
    return run_pass(Warehouse(spark, export_dir, store_dir), as_of, shipments, strict)


def history_catch_up(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Repeat the maintenance pass until the history converges, for example after an outage.

    Returns the final history with the number of `passes` that changed each row, and stores how
    many rows each pass changed. The source tables are read and joined only once.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    with warehouse.lock(HISTORY_LOCK):
        worksheet = prepare_maintenance_pass(
            warehouse, get_history_sources(warehouse), as_of
        )
        worksheet, change_counts = history.run_until_converged(worksheet)
        pass_metrics = spark.range(1).select(F.posexplode(F.lit(change_counts)))
        warehouse.stored(CATCH_UP_PASSES).add_new(
            pass_metrics.selectExpr(
                f"{timestamp_literal(as_of)} AS as_of",
                "pos + 1 AS pass_number",
                "col AS rows_changed",
            )
        )
        warehouse.stored(SHIPMENT_HISTORY).replace(worksheet)
    return history.select_history_columns(worksheet, "passes")


def history_export_events(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Queue and return the closed and invoiced events that the next maintenance pass would emit."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    worksheet = history.with_as_of(
        history.join_history_with_shipments(warehouse.history, warehouse.shipments),
        as_of,
    )
    worksheet = history.with_invoice_flag(worksheet, invoice_records(warehouse.cartons))
    events = materialize(history.get_export_events(worksheet))
    with warehouse.lock(HISTORY_LOCK):
        queue_events(warehouse, events)
    return events


def get_history_sources(
    warehouse: Warehouse,
    shipments: Sequence[str] | None = None,
    from_scratch: bool = False,
) -> history.Sources:
    """Return the current source tables for the history, optionally filtered to `shipments`.

    `from_scratch` uses an empty history instead of the stored one, which then need not exist.
    """
    cartons = warehouse.cartons
    sources = history.Sources(
        history=(
            SHIPMENT_HISTORY.empty(warehouse.spark)
            if from_scratch
            else warehouse.history
        ),
        shipments=warehouse.shipments,
        cartons=cartons,
        invoice_records=invoice_records(cartons),
        lines=warehouse.lines,
        bom=warehouse.bom,
        scans=warehouse.scans,
        setup=warehouse.setup,
    )
    if shipments is None:
        return sources
    return sources.only(create_keys_df(warehouse.spark, SHIPMENT, shipments))


def run_pass(
    warehouse: Warehouse,
    as_of: datetime,
    shipments: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the pass for `as_of` unless it is already committed, and return the rows it wrote."""
    commit_label = f"{'strict_pass' if strict else 'pass'}_{as_of:%Y%m%d_%H%M%S}"
    if shipments is not None:
        commit_label += (
            "_" + sha256(repr(sorted(set(shipments))).encode()).hexdigest()[:16]
        )
    table = warehouse.stored(SHIPMENT_HISTORY)
    with warehouse.lock(HISTORY_LOCK):
        if (previous_result := table.labelled(commit_label)) is not None:
            return previous_result
        worksheet = prepare_maintenance_pass(
            warehouse, get_history_sources(warehouse, shipments), as_of
        )
        write = table.replace if shipments is None else table.merge
        return write(history.run_maintenance_pass(worksheet, strict), commit_label)


def prepare_maintenance_pass(
    warehouse: Warehouse, sources: history.Sources, as_of: datetime
) -> DataFrame:
    """Queue events, record errors and return the worksheet for `history.run_maintenance_pass`.

    Both writes are idempotent and precede the history update, so an interrupted run loses neither.
    """
    worksheet = materialize(history.build_worksheet(sources, as_of))
    shipments_to_verify = history.get_shipments_to_verify(worksheet)
    notice_sums, _ = run_concurrently(
        warehouse.spark,
        lambda: compute_notice_sums(
            warehouse, "history_maintenance_pass", shipments_to_verify
        ),
        lambda: queue_events(warehouse, history.get_export_events(worksheet)),
    )
    return with_notice_sums(worksheet, notice_sums)


def queue_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Queue events for the downstream export, skipping any already queued."""
    warehouse.stored(EXPORT_EVENTS).add_new(events)
