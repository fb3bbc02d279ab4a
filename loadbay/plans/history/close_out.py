"""Jobs that close out invoiced trailers with the carrier."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import DEFAULT_AS_OF, timestamp_literal
from loadbay.operators import loads, sweeps
from loadbay.operators.joins import filter_by_keys, prefilter
from loadbay.operators.setup import get_load_part_size
from loadbay.operators.shipments import SHIPMENT
from loadbay.plans.history.maintenance import run_pass
from loadbay.plans.pending import queue_commands
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

LOOK_BACK_MINUTES = 120

_OUTPUT_COLUMNS = (SHIPMENT, "shipment_status", "ship_via", "invoice_date")


def invoice_sweep(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    minutes: int = LOOK_BACK_MINUTES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Queue a load-and-invoice command for parcel shipments that have no trailer report yet.

    Includes shipments invoiced in the last `minutes`, plus any in `also` that are at least closed.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    commands = _run_sweep(warehouse, warehouse.history, as_of, minutes, also)
    return commands.select(SHIPMENT, "ship_via", "file_name", "command")


def nightly_close_out(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run history maintenance and the invoice sweep, then size each trailer's load requests.

    If interrupted, rerun with the same `as_of`: a completed pass is not repeated, and no
    command is queued twice.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    updated_history = run_pass(warehouse, as_of)
    invoiced_shipments = _run_sweep(
        warehouse, updated_history, as_of, LOOK_BACK_MINUTES
    ).select(*_OUTPUT_COLUMNS)
    cartons = prefilter(warehouse.cartons, invoiced_shipments, SHIPMENT)
    trailers = loads.with_expected_load(
        invoiced_shipments, warehouse.shipments, cartons
    )
    return loads.with_sent_cartons(
        trailers, cartons, get_load_part_size(warehouse.setup)
    )


def _run_sweep(
    warehouse: Warehouse,
    history: DataFrame,
    as_of: datetime,
    minutes: int,
    also: Sequence[str] = (),
) -> DataFrame:
    lookback_start = as_of - timedelta(minutes=minutes)
    candidates = sweeps.find_unreported_trailers(
        history, warehouse.docs, warehouse.setup, lookback_start
    )
    candidates = candidates.select(*_OUTPUT_COLUMNS)
    if also:
        candidates = candidates.union(
            filter_by_keys(history, SHIPMENT, also).select(*_OUTPUT_COLUMNS)
        ).distinct()
    commands = materialize(
        sweeps.build_invoice_commands(candidates, timestamp_literal(as_of))
    )
    queue_commands(
        warehouse, "invoice_sweep", commands, SHIPMENT, timestamp_literal(as_of)
    )
    return commands
