"""Shipment progress metrics: shipped, tracked and labelled carton counts, and notice totals."""

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.operators.cartons import OUTBOUND
from loadbay.operators.documents import CARTON_NUMBER, get_labelled_carton_numbers
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import skew_join
from loadbay.operators.shipments import SHIPMENT


def compute_shipment_progress(
    cartons: DataFrame, docs: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return one row of progress metrics per shipment with outbound cartons.

    `notices` must already include their reference_id and totals.
    """
    assigned_cartons = cartons.where(
        f"{OUTBOUND} AND {SHIPMENT} IS NOT NULL"
    ).selectExpr(
        "lpn_id",
        "tc_lpn_id",
        SHIPMENT,
        f"lpn_facility_status = {codes.SHIPPED} AS shipped",
        "tracking_nbr IS NOT NULL AS tracked",
    )
    labels = get_labelled_carton_numbers(docs).withColumnRenamed(
        CARTON_NUMBER, "tc_lpn_id"
    )
    carton_totals = aggregate_by_key(
        skew_join(assigned_cartons, labels, ["tc_lpn_id"], ["lpn_id"]),
        [SHIPMENT],
        "count(*) AS carton_count",
        *(f"count_if({flag}) AS {flag}" for flag in ("shipped", "tracked", "labelled")),
    )
    notice_totals = aggregate_by_key(
        notices.where("status = 'ok'").withColumnRenamed("reference_id", SHIPMENT),
        [SHIPMENT],
        "count(*) AS notices",
        f"sum(quantity) FILTER (WHERE msg_type = '{codes.CARTON_NOTICE}') AS lpn_qty",
        f"sum(quantity) FILTER (WHERE msg_type = '{codes.ORDER_NOTICE}') AS po_qty",
    )
    return carton_totals.join(notice_totals, SHIPMENT, "left").fillna(0)
