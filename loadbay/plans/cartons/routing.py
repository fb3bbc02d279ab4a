"""Carton routing: ship via selection, load parts, and cancellation of parcels sent by freight."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import DEFAULT_AS_OF, timestamp_literal
from loadbay.operators import loads, ship_via, sweeps
from loadbay.operators.joins import filter_by_keys, filter_by_keys_with_placeholders
from loadbay.operators.setup import get_load_part_size
from loadbay.plans.pending import queue_commands
from loadbay.sources.problems import record_errors, build_error_entries
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse


def carton_ship_via(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    numbers: Sequence[str] | None = None,
) -> DataFrame:
    """Choose the ship via for every carton number by status, carrier, store rule and alternate.

    LOAD, SHPD, ERRR and DFLT indicate why none was chosen. Carton numbers whose own ship via is
    unknown, or whose rule is ambiguous, are recorded as errors. `numbers` limits the result to
    those carton numbers, including unknown ones.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    cartons = filter_by_keys_with_placeholders(warehouse.cartons, "tc_lpn_id", numbers)
    error_flags = ("unknown_via", "ambiguous_rule")
    chosen_vias = materialize(
        ship_via.choose_vias(cartons, warehouse.setup).selectExpr(
            "tc_lpn_id", "site", "chosen_via AS ship_via", "rule_id", *error_flags
        )
    )
    record_errors(
        warehouse,
        "carton_ship_via",
        *(
            build_error_entries(
                chosen_vias.where(flag), "carton", "tc_lpn_id", f"'{flag}'"
            )
            for flag in error_flags
        ),
    )
    return chosen_vias.drop(*error_flags)


def ship_via_rule_usage(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the cartons routed by each alternate and store rule, and flag shadowed rules."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    setup = warehouse.setup
    return ship_via.compute_rule_usage(
        ship_via.choose_vias(warehouse.cartons, setup), setup
    )


def load_part_numbers(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    part_size: int | None = None,
) -> DataFrame:
    """Split each shipment's loaded cartons into numbered parts that each fit one carrier request.

    `part_size` defaults to the value in the setup table's control row.
    """
    if part_size is not None and part_size < 1:
        raise ValueError(f"a part holds at least one carton, not {part_size}")
    warehouse = Warehouse(spark, export_dir, store_dir)
    return loads.assign_load_parts(
        warehouse.cartons, part_size or get_load_part_size(warehouse.setup)
    )


def ltl_cancel_sweep(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 12,
    also: Sequence[str] = (),
) -> DataFrame:
    """Queue a cancel command for cartons shipped by freight with a parcel tracking number.

    Covers those updated in the last `days` days, plus any in `also` that have a tracking number.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    cartons = warehouse.cartons
    columns = ("lpn_id", "tc_lpn_id", "ship_via", "tracking_nbr")
    candidates = sweeps.find_parcels_on_freight(
        cartons, as_of - timedelta(days=days)
    ).select(*columns)
    if also:
        candidates = candidates.union(
            filter_by_keys(cartons, "tc_lpn_id", also).select(*columns)
        ).distinct()
    commands = materialize(
        sweeps.build_cancel_commands(candidates, timestamp_literal(as_of))
    )
    queue_commands(
        warehouse, "ltl_cancel_sweep", commands, "tc_lpn_id", timestamp_literal(as_of)
    )
    return commands
