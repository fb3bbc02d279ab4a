"""Streams that keep the shipment history, the dock board and the notice totals current."""

from dataclasses import replace
from datetime import datetime, timedelta
from time import monotonic

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import DEFAULT_AS_OF
from loadbay.operators import history, notices, sweeps
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.shipments import (
    CLOSE_SCAN,
    LOAD_SCAN,
    SHIPMENT,
    TRAILER_SCAN,
    get_trailer_scans,
)
from loadbay.plans.history.maintenance import (
    HISTORY_LOCK,
    get_history_sources,
    prepare_maintenance_pass,
)
from loadbay.plans.pending import queue_commands
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import (
    ASN_MESSAGES,
    DOCK_SCANS,
    SHIPMENT_HISTORY,
    SHIPMENTS,
    Table,
)
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse
from loadbay.streaming.runner import (
    deduplicate_across_batches,
    merge_aggregates,
    run_stream,
)

# Maximum time a batch waits for a scheduled history job to finish.
HISTORY_LOCK_TIMEOUT_SECONDS = 3600

SWEPT_SHIPMENTS = Table(
    "swept_shipments",
    (SHIPMENT,),
    """tc_shipment_id string, ship_via string, invoice_date timestamp_ntz, command string,
    file_name string""",
)

SEEN_SCANS = Table(
    "seen_scans",
    ("scan_id",),
    "scan_id bigint, tc_shipment_id string, is_close boolean, mod_date_time timestamp_ntz",
    dated_by="mod_date_time",
)

DOCK_BOARD = Table(
    "dock_board",
    (SHIPMENT,),
    """tc_shipment_id string, load_scans bigint, close_scans bigint, last_load timestamp_ntz,
    close_date_first timestamp_ntz, close_date_last timestamp_ntz, is_closed boolean""",
)

BOARD_AGGREGATES = (
    "sum(load_scans) AS load_scans",
    "sum(close_scans) AS close_scans",
    "max(last_load) AS last_load",
    "min(close_date_first) AS close_date_first",
    "max(close_date_last) AS close_date_last",
    "sum(close_scans) > 0 AND (max(last_load) > max(close_date_last)) IS NOT TRUE AS is_closed",
)

SEEN_NOTICES = Table(
    "seen_notices",
    ("message_id",),
    """message_id bigint, msg_type string, reference_id string, created_dttm timestamp_ntz,
    status string, cartons bigint, quantity bigint""",
    dated_by="created_dttm",
)

NOTICE_TOTALS = Table(
    "notice_totals",
    (SHIPMENT,),
    f"tc_shipment_id string, {', '.join(f'{column} bigint' for column in notices.SUM_COLUMNS)}",
)


def history_state_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    every: str | None = None,
) -> DataFrame:
    """Run the maintenance pass on each incoming shipment and return the full history.

    `as_of` is the start time. When `every` is set, the clock advances with the elapsed time.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    history_table = warehouse.stored(SHIPMENT_HISTORY)
    start_time = monotonic()

    def upsert_history(batch_df: DataFrame, batch_label: str) -> None:
        now = as_of + timedelta(seconds=int(monotonic() - start_time) if every else 0)
        with warehouse.lock(HISTORY_LOCK, HISTORY_LOCK_TIMEOUT_SECONDS):
            if history_table.labelled(batch_label) is None:
                shipments_df = materialize(batch_df)
                sources = get_history_sources(warehouse).only(
                    shipments_df.select(SHIPMENT)
                )
                prepared_df = prepare_maintenance_pass(
                    warehouse, replace(sources, shipments=shipments_df), now
                )
                history_table.merge(
                    history.run_maintenance_pass(prepared_df), batch_label
                )

    run_stream(
        warehouse, "history_state", warehouse.arriving(SHIPMENTS), upsert_history, every
    )
    return history_table.read()


def invoice_sweep_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Queue one load-and-invoice command per unreported parcel shipment as its history arrives.

    Unlike the scheduled sweep, this has no lookback window, so no shipment is missed after an outage.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    swept_table = warehouse.stored(SWEPT_SHIPMENTS)

    def queue_invoice_commands(batch_df: DataFrame, batch_label: str) -> None:
        unreported_df = sweeps.find_unreported_trailers(
            batch_df, warehouse.docs, warehouse.setup
        )
        commands_df = sweeps.build_invoice_commands(
            unreported_df, "invoice_date"
        ).dropDuplicates([SHIPMENT])
        new_commands_df = deduplicate_across_batches(
            swept_table, commands_df, batch_label
        )
        queue_commands(
            warehouse, "invoice_sweep_stream", new_commands_df, SHIPMENT, "invoice_date"
        )

    run_stream(
        warehouse,
        "invoice_sweep",
        warehouse.arriving(SHIPMENT_HISTORY),
        queue_invoice_commands,
        every,
    )
    return swept_table.read().drop("file_name")


def trailer_activity_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain a dock board with each trailer's load scans, close scans and current closed status."""
    warehouse = Warehouse(spark, export_dir, store_dir)
    seen_table = warehouse.stored(SEEN_SCANS)
    board_table = warehouse.stored(DOCK_BOARD)

    def update_dock_board(batch_df: DataFrame, batch_label: str) -> None:
        scans_df = get_trailer_scans(
            batch_df, warehouse.shipments, f"{LOAD_SCAN} OR {CLOSE_SCAN}"
        )
        metrics_df = deduplicate_across_batches(
            seen_table, scans_df, batch_label
        ).selectExpr(
            SHIPMENT,
            "IF(is_close, 0L, 1L) AS load_scans",
            "IF(is_close, 1L, 0L) AS close_scans",
            "IF(is_close, NULL, mod_date_time) AS last_load",
            "IF(is_close, mod_date_time, NULL) AS close_date_first",
            "close_date_first AS close_date_last",
        )
        merge_aggregates(
            board_table,
            aggregate_by_key(metrics_df, [SHIPMENT], *BOARD_AGGREGATES),
            BOARD_AGGREGATES,
            batch_label,
        )

    stream_df = warehouse.arriving(DOCK_SCANS).where(TRAILER_SCAN)
    run_stream(warehouse, "trailer_activity", stream_df, update_dock_board, every)
    return board_table.read()


def asn_verify_stream(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Aggregate incoming notices for unverified shipments and flag those that fully reconcile.

    Invalid notices are quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    seen_table = warehouse.stored(SEEN_NOTICES)
    totals_table = warehouse.stored(NOTICE_TOTALS)
    sum_exprs = [f"sum({column}) AS {column}" for column in notices.SUM_COLUMNS]

    def update_notice_totals(batch_df: DataFrame, batch_label: str) -> None:
        parsed_df = materialize(notices.compute_message_totals(batch_df, "raw_text"))
        new_notices_df, _ = run_concurrently(
            spark,
            lambda: deduplicate_across_batches(
                seen_table, parsed_df.where("status = 'ok'"), batch_label
            ),
            lambda: quarantine(
                warehouse, ASN_MESSAGES, parsed_df.where("status != 'ok'"), "status"
            ),
        )
        enriched_df = notices.with_invoice_date(
            new_notices_df, warehouse.history.where(history.UNVERIFIED)
        )
        merge_aggregates(
            totals_table, notices.sum_notices(enriched_df), sum_exprs, batch_label
        )

    stream_df = warehouse.arriving(ASN_MESSAGES).where(notices.IS_NOTICE)
    run_stream(warehouse, "asn_verify", stream_df, update_notice_totals, every)
    joined_df = totals_table.read().join(warehouse.history, SHIPMENT)
    return joined_df.selectExpr(
        SHIPMENT,
        "lpn_notices + po_notices AS notices",
        "asn_cartons",
        "lpn_qty",
        "po_qty",
        f"{history.CARTONS_MATCH} AND {history.ORDERS_MATCH} AS verified",
    )
