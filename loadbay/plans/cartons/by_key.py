"""Cartons and their audit trails, bucketed by key to keep point lookups cheap at any scale."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.operators import trails
from loadbay.operators.cartons import with_line_totals
from loadbay.operators.joins import skew_join
from loadbay.operators.labels import label_holdings
from loadbay.operators.notices import parse_notices
from loadbay.operators.responses import parse_carton_responses, label_answers
from loadbay.plans.keyed import Keyed, KeyedStore, apply_by_key
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import ASN_MESSAGES, CARRIER_MESSAGES, LABEL_RESPONSES
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

CARTON_STORE = "carton_store"
TRAIL_STORE = "carton_trails"

# Above this count the IDs span nearly every bucket, so filter by carton number only.
MOST_IDS_IN_FILTER = 10_000


def carton_lookup_store(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    numbers: Sequence[str] | None = None,
) -> DataFrame:
    """Load cartons, lines and documents into the keyed store and return a summary per carton.

    Each load is a full refresh that includes changes made by jobs. With `numbers`, returns only
    those cartons and reads only their row groups, reusing the previous load if one exists.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    tables = _get_carton_tables(warehouse, reload=numbers is None)
    cartons = tables["cartons"]
    lines = tables["lines"]
    docs = tables["docs"]
    if numbers is not None:
        number_filter = F.col("tc_lpn_id").isin(list(numbers))
        cartons = cartons.where(number_filter)
        docs = docs.where(F.col("object_id").isin(list(numbers)))
        id_rows = (
            tables["numbers"].where(number_filter).rows.take(MOST_IDS_IN_FILTER + 1)
        )
        if len(id_rows) <= MOST_IDS_IN_FILTER:
            id_filter = F.col("lpn_id").isin([row.lpn_id for row in id_rows])
            cartons = cartons.where(id_filter)
            lines = lines.where(id_filter)
    carton_totals = apply_by_key(with_line_totals, cartons, lines)
    labels = apply_by_key(label_holdings, docs)
    return skew_join(
        carton_totals, labels, ["tc_lpn_id"], ["lpn_id"], keyed_like=cartons.rows
    ).selectExpr(
        "lpn_id",
        "tc_lpn_id",
        "tc_shipment_id",
        "lpn_facility_status",
        "tracking_nbr",
        "line_count",
        "item_count",
        "units",
        "coalesce(doc_count, 0) AS doc_count",
        "doc_id",
        "doc_url",
    )


def join_stored_cartons_with_lines(
    warehouse: Warehouse, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply `join_fn` to the last loaded cartons and lines; joining on lpn_id needs no shuffle."""
    tables = _get_carton_tables(warehouse, reload=False)
    return apply_by_key(join_fn, tables["cartons"], tables["lines"])


def carton_trace(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    numbers: Sequence[str] | None = None,
) -> DataFrame:
    """Return carton audit trails: scans, commands, print files, responses, labels and notices.

    Trails are rebuilt and stored by carton number; malformed responses and notices are quarantined.
    With `numbers`, returns only those trails, reusing the previous build if one exists.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    store = KeyedStore(warehouse, TRAIL_STORE)
    if numbers is None or store.is_new():
        store.replace(carton_number={"trails": _build_all_trails(warehouse)})
    trails_df = store.tables()["trails"].rows
    return (
        trails_df
        if numbers is None
        else trails_df.where(F.col("carton_number").isin(list(numbers)))
    )


def _get_carton_tables(warehouse: Warehouse, reload: bool) -> dict[str, Keyed]:
    """Return the keyed carton tables, loading them first if missing or if `reload` is set.

    Cartons and lines are bucketed by their join key, lpn_id; `numbers` maps carton numbers to IDs.
    """
    store = KeyedStore(warehouse, CARTON_STORE)
    if reload or store.is_new():
        cartons = warehouse.cartons
        store.replace(
            lpn_id={"cartons": cartons, "lines": warehouse.lines},
            tc_lpn_id={"numbers": cartons.select("tc_lpn_id", "lpn_id")},
            object_id={"docs": warehouse.docs},
        )
    return store.tables()


def _build_all_trails(warehouse: Warehouse) -> DataFrame:
    spark, feed = warehouse.spark, warehouse.feed
    recovery_responses = label_answers(warehouse.label_answers)
    carton_notices = parse_notices(
        warehouse.notices.where(f"msg_type = '{codes.CARTON_NOTICE}'")
    )
    notices_with_numbers = carton_notices.selectExpr(
        "* EXCEPT (lines)", "array_distinct(lines.carton) AS numbers"
    )
    responses, notices = run_concurrently(
        spark,
        partial(
            materialize,
            parse_carton_responses(warehouse.messages).unionByName(recovery_responses),
        ),
        partial(materialize, notices_with_numbers),
    )
    entries = (
        trails.build_scan_entries(warehouse.scans, warehouse.cartons),
        trails.build_command_entries(feed),
        trails.build_print_file_entries(feed),
        trails.build_response_entries(responses),
        trails.build_label_entries(warehouse.docs),
        trails.build_notice_entries(notices),
    )
    malformed_responses = responses.where("outcome = 'unreadable'")
    malformed_notices = notices.where("status = 'malformed'")
    trails_df, *_ = run_concurrently(
        spark,
        lambda: materialize(trails.trails(*entries)),
        lambda: quarantine(
            warehouse,
            CARRIER_MESSAGES,
            malformed_responses.where("NOT is_recovery"),
            "outcome",
        ),
        lambda: quarantine(
            warehouse,
            LABEL_RESPONSES,
            malformed_responses.where("is_recovery"),
            "outcome",
        ),
        lambda: quarantine(warehouse, ASN_MESSAGES, malformed_notices, "status"),
    )
    return trails_df
