"""Build create request payloads for single cartons and carton lists without sending them."""

from pyspark.sql import DataFrame, SparkSession

from loadbay import codes
from loadbay.operators import requests
from loadbay.operators.cartons import (
    INTERNATIONAL,
    OUTBOUND,
    get_first_carton_per_number,
)
from loadbay.operators.commands import get_accepted_commands
from loadbay.operators.customs import build_declarations
from loadbay.sources.warehouse import Warehouse


def create_request_domestic(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a create request for each packed domestic carton using its own ship via."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    domestic = warehouse.cartons.where(f"{OUTBOUND} AND NOT {INTERNATIONAL}")
    packed = requests.packed(domestic, warehouse.lines)
    create_requests = requests.with_domestic_payload(packed, warehouse.facilities)
    return create_requests.select("lpn_id", "tc_lpn_id", "units", "payload")


def create_request_with_via(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    ship_via: str | None = None,
) -> DataFrame:
    """Build a create request per domestic carton number, with its label and resolved ship via.

    If provided, `ship_via` overrides the ship via for all cartons.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    unique_cartons = get_first_carton_per_number(
        warehouse.cartons, *requests.REQUEST_INPUTS
    )
    packed = requests.packed(
        unique_cartons.where(f"NOT {INTERNATIONAL}"), warehouse.lines
    )
    create_requests = requests.with_labelled_payload(
        packed, warehouse.facilities, warehouse.setup, ship_via
    )
    return create_requests.selectExpr(
        "tc_lpn_id",
        "lpn_id",
        "chosen_via AS ship_via",
        "label IS NOT NULL AS has_label",
        "payload",
    )


def create_request_international(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a create request with a customs declaration for each packed international carton."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    lines = warehouse.lines
    international = warehouse.cartons.where(f"{OUTBOUND} AND {INTERNATIONAL}")
    packed = requests.packed(
        build_declarations(international, lines, warehouse.bom, warehouse.setup), lines
    )
    create_requests = requests.with_international_payload(packed, warehouse.facilities)
    return create_requests.select("lpn_id", "tc_lpn_id", "declared_value", "payload")


def create_request_multi(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one create request for each command that lists several cartons."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    multi_carton_feed = warehouse.feed.where("contains(payload, ',')")
    commands = get_accepted_commands(multi_carton_feed, [codes.CREATE], "command_value")
    requested_cartons = requests.get_requested_cartons(
        commands, warehouse.cartons, warehouse.lines
    )
    return requests.build_multi_carton_requests(
        commands, requested_cartons, warehouse.facilities
    )
