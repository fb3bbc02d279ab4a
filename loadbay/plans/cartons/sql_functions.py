"""Warehouse lookups and request builders exposed as SQL functions.

Each is a correlated subquery on a temporary view defined by the DataFrame operators, so business
logic is not duplicated. Catalyst inlines each call: a column argument becomes a single join for
all rows, and a literal key is pushed down to the scans.

The views are refreshed whenever a job in the same session changes the store. To pick up writes
from another process, register the functions again.
"""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadbay import codes
from loadbay.functions.registry import register_sql_helpers
from loadbay.operators import labels, loads, requests
from loadbay.operators.cartons import get_first_carton_per_number
from loadbay.operators.commands import filter_commands_by_type, parse_lines
from loadbay.operators.setup import get_load_part_size
from loadbay.operators.ship_via import choose_vias
from loadbay.operators.shipments import carton_counts
from loadbay.sources.warehouse import Warehouse

# Return type and body of each function, which takes one string argument, `asked`. For an unknown
# or null key, scalar functions return the last coalesce argument and table functions no rows.
LOOKUP_FUNCTIONS = {
    "carton_ship_via": """STRING RETURN coalesce(
        (SELECT max(chosen_via) FROM loadbay_ship_vias WHERE tc_lpn_id = asked), 'ERRR')""",
    "carton_label_url": """STRING RETURN coalesce(
        (SELECT max(struct(doc_url AS value)) FROM loadbay_live_labels WHERE tc_lpn_id = asked),
        (SELECT max(struct(coalesce(tracking_nbr, tc_lpn_id) AS value))
         FROM loadbay_outbound_numbers WHERE tc_lpn_id = asked),
        struct('0' AS value)).value""",
    "invoiced_carton_count": f"""BIGINT RETURN coalesce(
        (SELECT max(struct(count_code AS value))
         FROM loadbay_carton_counts WHERE tc_shipment_id = asked),
        struct({codes.SHIPMENT_NOT_FOUND}L AS value)).value""",
    "carton_labels": f"""TABLE (doc_id BIGINT, doc_url STRING, stat_code INT) RETURN
        SELECT doc_id, doc_url, stat_code FROM loadbay_documents
        WHERE doc_type = '{codes.LABEL_DOC}' AND object_id = asked""",
    "shipment_cartons": """TABLE (lpn_id BIGINT, tc_lpn_id STRING, lpn_facility_status INT) RETURN
        SELECT lpn_id, tc_lpn_id, lpn_facility_status FROM loadbay_cartons
        WHERE tc_shipment_id = asked""",
}

# These return null (or no rows) if the key is unknown or there is nothing to send for it.
BUILDER_FUNCTIONS = {
    "carton_label_text": """STRING RETURN
        SELECT max(label_text) FROM loadbay_label_texts WHERE tc_lpn_id = asked""",
    "create_request": """STRING RETURN
        SELECT max(payload) FROM loadbay_creates WHERE tc_lpn_id = asked""",
    "cancel_request": """STRING RETURN
        SELECT max(payload) FROM loadbay_cancels WHERE carton_number = asked""",
    "manifest_request": """STRING RETURN
        SELECT max(payload) FROM loadbay_manifests WHERE tc_shipment_id = asked""",
    "load_requests": """TABLE (part_num INT, payload STRING) RETURN
        SELECT part_num, payload FROM loadbay_loads WHERE tc_shipment_id = asked""",
}

_ALL_SUBJECTS_SQL = f"""
    WITH subjects AS (
        SELECT command_value AS subject, collect_set(command_type) AS types
        FROM {{commands}} GROUP BY command_value
    ), built AS (
        SELECT 'label' AS document, subject, 1 AS part_num, carton_label_text(subject) AS payload
        FROM subjects WHERE array_contains(types, '{codes.PRINT}')
        UNION ALL SELECT 'create', subject, 1, create_request(subject)
        FROM subjects WHERE array_contains(types, '{codes.CREATE}') AND NOT contains(subject, ',')
        UNION ALL SELECT 'cancel', subject, 1, cancel_request(subject)
        FROM subjects WHERE arrays_overlap(types, array('{codes.CANCEL}', '{codes.UPGRADE}'))
        UNION ALL SELECT 'load', subject, part_num, payload
        FROM subjects, LATERAL load_requests(subject)
        WHERE arrays_overlap(types, array('{codes.LOAD}', '{codes.LOAD_AND_INVOICE}'))
        UNION ALL SELECT 'manifest', subject, 1, manifest_request(subject)
        FROM subjects
        WHERE arrays_overlap(types, array('{codes.MANIFEST}', '{codes.LOAD_AND_INVOICE}'))
    )
    SELECT * FROM built WHERE payload IS NOT NULL"""

_ALL_KEYS_SQL = f"""
    WITH numbers AS (
        SELECT tc_lpn_id AS lookup_key FROM loadbay_cartons
        UNION SELECT object_id FROM loadbay_documents WHERE doc_type = '{codes.LABEL_DOC}'
        UNION SELECT command_value FROM {{prints}}
    ), shipments AS (
        SELECT tc_shipment_id AS lookup_key FROM loadbay_shipments
        UNION SELECT tc_shipment_id FROM loadbay_cartons
        UNION SELECT command_value FROM {{loads}}
    ), by_number AS (
        SELECT lookup_key, carton_ship_via(lookup_key) AS ship_via,
               carton_label_url(lookup_key) AS label_url
        FROM numbers WHERE lookup_key IS NOT NULL
    )
    SELECT lookup, lookup_key, answer
    FROM by_number UNPIVOT INCLUDE NULLS (answer FOR lookup IN (ship_via, label_url))
    UNION ALL
    SELECT 'invoiced_count', lookup_key, string(invoiced_carton_count(lookup_key))
    FROM shipments WHERE lookup_key IS NOT NULL"""

# Temp views are session-scoped, so a query must be analysed before another store replaces them.
_registration_lock = threading.RLock()


def sql_lookup_functions(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    sql: str | None = None,
) -> DataFrame:
    """Register the ship via, label and invoiced count lookups as SQL functions and apply them.

    Returns their results for every key referenced by a table or command, including unknown keys.
    With `sql`, returns the result of that statement against the current tables instead.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    with _registration_lock:
        register_lookups(warehouse)
        if sql is not None:
            return spark.sql(sql)
        print_commands = filter_commands_by_type(warehouse.feed, [codes.PRINT])
        load_commands = filter_commands_by_type(
            warehouse.feed, [codes.LOAD, codes.LOAD_AND_INVOICE]
        )
        return spark.sql(_ALL_KEYS_SQL, prints=print_commands, loads=load_commands)


def sql_request_functions(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    sql: str | None = None,
) -> DataFrame:
    """Register the label and carrier request builders as SQL functions and apply them.

    Returns each document that the commands request for a single known carton or shipment, without
    sending anything. With `sql`, returns the result of that statement instead.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    with _registration_lock:
        register_builders(warehouse)
        if sql is not None:
            return spark.sql(sql)
        return spark.sql(_ALL_SUBJECTS_SQL, commands=parse_lines(warehouse.feed))


def register_lookups(warehouse: Warehouse) -> None:
    """Register `LOOKUP_FUNCTIONS` over the warehouse tables, including stored changes."""
    warehouse.on_change(register_lookups)
    cartons = warehouse.cartons
    docs = warehouse.docs
    shipments = warehouse.shipments
    views = {
        "cartons": cartons,
        "documents": docs,
        "shipments": shipments,
        "ship_vias": choose_vias(cartons, warehouse.setup),
        "live_labels": labels.live_labels(docs),
        "outbound_numbers": get_first_carton_per_number(cartons, "tracking_nbr"),
        "carton_counts": carton_counts(shipments, cartons, known_only=True),
    }
    _register_views_and_functions(warehouse.spark, views, LOOKUP_FUNCTIONS)


def register_builders(warehouse: Warehouse) -> None:
    """Register `BUILDER_FUNCTIONS` over the warehouse tables, including stored changes."""
    warehouse.on_change(register_builders)
    cartons = warehouse.cartons
    lines = warehouse.lines
    shipments = warehouse.shipments
    facilities = warehouse.facilities
    setup = warehouse.setup

    def to_commands(df: DataFrame, key_col: str) -> DataFrame:
        return df.selectExpr(
            "0 feed_id", "'' command_type", f"{key_col} command_value"
        ).distinct()

    labelled = labels.resolve_vias_and_labels(cartons, facilities, setup)
    packed_cartons = requests.packed(
        get_first_carton_per_number(cartons, *requests.REQUEST_INPUTS), lines
    )
    trailers = loads.with_expected_load(
        shipments.select("tc_shipment_id"), shipments, cartons
    )
    views = {
        "label_texts": labelled.selectExpr(
            "tc_lpn_id", f"{labels.label_markup()} AS label_text"
        ),
        "creates": requests.build_single_carton_requests(
            packed_cartons, lines, facilities, warehouse.bom, setup
        ),
        "cancels": requests.build_cancel_requests(to_commands(cartons, "tc_lpn_id")),
        "manifests": requests.build_manifest_requests(
            to_commands(shipments, "tc_shipment_id")
        ),
        "loads": loads.load_requests(
            trailers, shipments, cartons, get_load_part_size(setup)
        ),
    }
    _register_views_and_functions(warehouse.spark, views, BUILDER_FUNCTIONS)


def _register_views_and_functions(
    spark: SparkSession, views: Mapping[str, DataFrame], functions: Mapping
) -> None:
    with _registration_lock:
        register_sql_helpers(spark)
        for name, df in views.items():
            df.createOrReplaceTempView(f"loadbay_{name}")
        for name, body in functions.items():
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(asked STRING) RETURNS {body}"
            )
