"""Jobs that process trailer-level commands: load, manifest, or both."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay import codes
from loadbay.functions.times import DEFAULT_AS_OF
from loadbay.operators import loads
from loadbay.operators.commands import get_accepted_commands, get_requested_shipments
from loadbay.operators.documents import trailer_reports
from loadbay.operators.joins import filter_by_keys
from loadbay.operators.requests import Namespaces, build_manifest_requests
from loadbay.operators.responses import (
    load_responses,
    manifest_responses,
    parse_manifest_totals,
)
from loadbay.operators.setup import get_load_part_size
from loadbay.operators.shipments import SHIPMENT
from loadbay.plans.carrier.applying import store_reports
from loadbay.plans.carrier.messaging import send_requests
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import record_errors, build_error_entries
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

LOAD_COMMANDS = (codes.LOAD, codes.LOAD_AND_INVOICE)
MANIFEST_COMMANDS = (codes.MANIFEST, codes.LOAD_AND_INVOICE)


def load_trailer_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Send each requested shipment's cartons to the carrier in numbered load requests.

    A shipment without shipped cartons is rejected and recorded as an error with its count code.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    shipment_ids = get_requested_shipments(warehouse.feed, LOAD_COMMANDS)
    trailers = materialize(get_expected_loads(warehouse, shipment_ids))
    errors = build_error_entries(
        trailers.where("parts = 0"), "shipment", SHIPMENT, "'count_code ' || expected"
    )
    record_errors(warehouse, "load_trailer_job", errors)
    return send_load_requests(
        warehouse, build_load_requests(warehouse, trailers), as_of, namespaces
    )


def manifest_trailer_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Send a manifest request for each manifest or load-and-invoice command."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    commands = get_accepted_commands(
        warehouse.feed, MANIFEST_COMMANDS, "command_type", "command_value"
    )
    return _send_manifest_requests(warehouse, materialize(commands), as_of, namespaces)


def load_reconciliation(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile the carrier's loaded carton count with the shipped count per requested shipment."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    trailers = get_expected_loads(
        warehouse, get_requested_shipments(warehouse.feed, LOAD_COMMANDS)
    )
    return loads.reconcile_loads(trailers, load_responses(warehouse.messages))


def manifest_reconciliation(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each trailer's latest manifest with the shipped carton count and weight in pounds.

    The carrier bills by its manifest. Unweighed cartons fall back to their estimated weight.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    return loads.reconcile_manifests(
        parse_manifest_totals(warehouse.messages), warehouse.cartons
    )


def trailer_invoice_job(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    shipments: Sequence[str] | None = None,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Process load-and-invoice commands end to end, optionally filtered to `shipments`.

    Sends each trailer's load requests, then its manifest request regardless of the load outcome,
    and stores the reports received so far. Returns each trailer's state; unbalanced and failed
    trailers are recorded as errors.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    docs = warehouse.docs
    messages = warehouse.messages
    commands = get_accepted_commands(
        warehouse.feed, [codes.LOAD_AND_INVOICE], "command_type", "command_value"
    )
    commands = materialize(filter_by_keys(commands, "command_value", shipments))
    shipment_ids = commands.selectExpr(f"command_value AS {SHIPMENT}").distinct()
    expected_loads = get_expected_loads(warehouse, shipment_ids)
    trailers, manifests = run_concurrently(
        spark,
        lambda: materialize(
            loads.reconcile_loads(expected_loads, load_responses(messages))
        ),
        lambda: materialize(manifest_responses(messages).drop("raw_text")),
    )
    matched_shipments = warehouse.shipments.join(trailers, SHIPMENT, "left_semi")
    reports = trailer_reports(manifests, matched_shipments).where("is_known")

    def send_load_then_manifest() -> None:
        send_load_requests(
            warehouse, build_load_requests(warehouse, trailers), as_of, namespaces
        )
        _send_manifest_requests(warehouse, commands, as_of, namespaces)

    states, *_ = run_concurrently(
        spark,
        lambda: materialize(
            loads.derive_invoice_states(trailers, manifests, reports, docs)
        ),
        lambda: store_reports(warehouse, reports, as_of),
        send_load_then_manifest,
    )
    record_errors(
        warehouse,
        "trailer_invoice_job",
        build_error_entries(
            states.where("NOT balanced"), "shipment", SHIPMENT, "'unbalanced'"
        ),
        build_error_entries(
            states.where("trailer_state = 'failed'"), "shipment", SHIPMENT, "'failed'"
        ),
    )
    return states


def get_expected_loads(warehouse: Warehouse, shipment_ids: DataFrame) -> DataFrame:
    """Return the given shipments with the columns added by `with_expected_load`."""
    return loads.with_expected_load(
        shipment_ids, warehouse.shipments, warehouse.cartons
    )


def build_load_requests(warehouse: Warehouse, trailers: DataFrame) -> DataFrame:
    """Build and materialize the load requests for the output of `get_expected_loads`."""
    part_size = get_load_part_size(warehouse.setup)
    return materialize(
        loads.load_requests(trailers, warehouse.shipments, warehouse.cartons, part_size)
    )


def send_load_requests(
    warehouse: Warehouse,
    requests_df: DataFrame,
    as_of: datetime,
    namespaces: Namespaces,
) -> DataFrame:
    """Send and return load requests. A previously sent part is resent if its payload changed."""
    dedup_key = f"concat_ws('/', {SHIPMENT}, string(part_num), sha2(payload, 256))"
    send_requests(
        warehouse, codes.LOAD_CONTEXT, requests_df, dedup_key, as_of, namespaces
    )
    return requests_df


def _send_manifest_requests(
    warehouse: Warehouse, commands: DataFrame, as_of: datetime, namespaces: Namespaces
) -> DataFrame:
    requests_df = build_manifest_requests(commands)
    send_requests(
        warehouse, codes.MANIFEST_CONTEXT, requests_df, "feed_id", as_of, namespaces
    )
    return requests_df
