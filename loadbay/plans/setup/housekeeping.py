"""Jobs that prepare warehouse data for downstream jobs."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.registry import register_sql_helpers
from loadbay.functions.times import DEFAULT_AS_OF, timestamp_literal
from loadbay.operators import export_checks
from loadbay.operators.ordering import get_max_value, with_surrogate_ids
from loadbay.operators.setup import build_missing_store_rows
from loadbay.plans.carrier.applying import DOCUMENTS_LOCK
from loadbay.plans.history.maintenance import HISTORY_LOCK
from loadbay.plans.together import run_concurrently
from loadbay.sources.schemas import EXPORT_TABLES, SETUP_CODES, Table
from loadbay.sources.warehouse import Warehouse, blanks_as_null

CHECKED_TABLES = (
    "shipments",
    "shipment_history",
    "cartons",
    "carton_lines",
    "item_bom",
    "facilities",
)

INGEST_ERRORS = Table(
    "ingest_errors", ("check_name", "row_key"), "check_name string, row_key string"
)

SETUP_AUDIT = Table(
    "setup_audit",
    ("code_type", "code_id"),
    """fix_id bigint, added_dttm timestamp_ntz, code_type string, code_id string,
    qualifier string, code_value string, code_desc string, start_nbr int, end_nbr int""",
)


def warehouse_export_ingest(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    also: Sequence[str] = (),
) -> DataFrame:
    """Ingest an export and count the rows that downstream jobs would drop or double-count.

    Loads the six checked tables, plus any named in `also`, overwriting the previous load. Nothing
    is written if any table fails schema validation. Rows that fail data quality checks are still
    loaded, and their keys are recorded as ingest errors.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    tables = [EXPORT_TABLES[name] for name in dict.fromkeys((*CHECKED_TABLES, *also))]

    def load_table(table: Table) -> None:
        warehouse.stored(table).replace(
            blanks_as_null(warehouse.exported(table), table.schema)
        )

    run_concurrently(
        spark, *(partial(warehouse.check_schema, table) for table in tables)
    )
    with warehouse.lock(HISTORY_LOCK), warehouse.lock(DOCUMENTS_LOCK):
        run_concurrently(spark, *(partial(load_table, table) for table in tables))
    warehouse.announce_change()

    cartons_df = warehouse.cartons
    lines_df = warehouse.lines
    history_df = warehouse.history
    shipments_df = warehouse.shipments
    failures_df = warehouse.stored(INGEST_ERRORS).replace(
        export_checks.find_carton_failures(
            cartons_df, shipments_df, warehouse.facilities
        )
        .union(export_checks.find_line_failures(lines_df, cartons_df, warehouse.bom))
        .union(export_checks.find_history_failures(history_df, shipments_df))
    )
    return export_checks.summarise_checks(failures_df, cartons_df, lines_df, history_df)


def new_store_setup(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    fix_id: int = 1,
    store_number: str | None = None,
) -> DataFrame:
    """Insert the code row and carton number counter for every new store, or just `store_number`.

    Returns the inserted rows, each of which is audited under `fix_id`. A `fix_id` of 0 means that
    the change has not been registered, and nothing is inserted.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    with warehouse.lock("setup"):
        setup_df = warehouse.setup
        new_rows_df = build_missing_store_rows(warehouse.facilities, setup_df)
        if store_number is not None:
            new_rows_df = new_rows_df.where(F.col("code_id") == store_number)
        if fix_id == 0:
            return new_rows_df.where("false")
        warehouse.stored(SETUP_AUDIT).add_new(
            new_rows_df.selectExpr(
                "*", f"{fix_id} AS fix_id", f"{timestamp_literal(as_of)} AS added_dttm"
            )
        )
        max_id = get_max_value(setup_df.select("setup_id"))
        with_ids_df = with_surrogate_ids(
            new_rows_df, "setup_id", SETUP_AUDIT.key, max_id
        )
        warehouse.stored(SETUP_CODES).append(
            with_ids_df.selectExpr("*", "NULL AS carrier_code")
        )
    warehouse.announce_change()
    return new_rows_df


def sql_helper_functions(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register is_number, site_code and xml_escape as SQL functions, and apply each to a table."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    register_sql_helpers(spark)
    return spark.sql(
        """
        SELECT DISTINCT 'is_number' AS helper, scan_id AS row_id,
               CAST(is_number(ref_field_1) AS STRING) AS answer
        FROM {scans}
        UNION ALL SELECT 'site_code', lpn_id, site_code(misc_instr_code_5) FROM {cartons}
        UNION ALL SELECT DISTINCT 'xml_escape', feed_id, xml_escape(payload) FROM {feed}
        """,
        scans=warehouse.scans,
        cartons=warehouse.cartons,
        feed=warehouse.feed,
    )
