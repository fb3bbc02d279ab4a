"""Parse lines, totals and shipment references from advance ship notice (ASN) XML bodies.

Bodies are parsed in the scan stage. Only the extracted values are shuffled, including when
deduplicating redelivered notices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.codes import CARTON_NOTICE, ORDER_NOTICE
from loadbay.functions.text import is_in
from loadbay.functions.xml_reader import AllElements, with_xml_fields
from loadbay.operators.cartons import ON_BOARD
from loadbay.operators.grouping import first_by, aggregate_by_key
from loadbay.operators.joins import join_dimension, skew_join
from loadbay.operators.shipments import SHIPMENT
from loadbay.operators.sizing import repartition_small_input
from loadbay.sources.scratch import materialize

IS_NOTICE = is_in("msg_type", (CARTON_NOTICE, ORDER_NOTICE))

# Carton-level notices get a reference once processed (result code 25), order-level ones if stored.
NEEDS_REFERENCE = f"""((reference_id IS NULL AND (
    (msg_type = '{CARTON_NOTICE}' AND result_code = 25)
    OR (msg_type = '{ORDER_NOTICE}' AND is_msg_stored = 1))) IS TRUE)"""

# A notice with an unresolved reference could belong to any shipment, so every check includes it.
UNRESOLVED_REFERENCE = "(coalesce(reference_id, 'ERROR') = 'ERROR')"

# A notice counts towards its shipment only if it is valid and was sent after the invoice.
IS_VALID_AFTER_INVOICE = "(status = 'ok' AND created_dttm > invoice_date)"

# The per-shipment aggregates returned by `sum_notices`.
SUM_COLUMNS = ("lpn_notices", "asn_cartons", "lpn_qty", "po_notices", "po_qty")

# Log metadata columns, which may change between exports, and columns derived from the XML body.
LOG_COLUMNS = (
    "msg_type",
    "reference_id",
    "result_code",
    "is_msg_stored",
    "created_dttm",
)
BODY_COLUMNS = (
    "has_asn",
    "first_shipment",
    "status",
    "cartons",
    "quantity",
    "raw_text",
)

_QUANTITY = r"r'^-?[0-9]{1,5}\z'"

_ASN = "tXML/Message/ASN"
_HEAD = {"shipment": "ShipmentID"}
_CARTON_LINE = {"qty": "LPNDetailQuantity/ShippedAsnQuantity"}
_ORDER_LINE = {"qty": "Quantity/ShippedQty"}

_LINES = f"""flatten(transform(asns, asn -> IF(
    msg_type = '{CARTON_NOTICE}',
    flatten(transform(asn.cartons, carton -> transform(carton.details, detail ->
        named_struct('shipment', asn.shipment, 'carton', carton.number, 'detail', detail)))),
    transform(asn.details, detail ->
        named_struct('shipment', asn.shipment, 'carton', string(NULL), 'detail', detail)))))"""

_TOTAL_QUANTITY = (
    "aggregate(lines.detail.qty, 0L, (n, q) -> n + coalesce(try_cast(q AS INT), 0))"
)

# Mark unparseable carton-level notices as 'ERROR' so that they are not retried.
_REFERENCE = f"""CASE WHEN NOT {NEEDS_REFERENCE} THEN reference_id
                      WHEN has_asn THEN first_shipment
                      WHEN msg_type = '{CARTON_NOTICE}' THEN 'ERROR' END"""

_OUTCOME = f"""CASE WHEN NOT {NEEDS_REFERENCE} THEN 'kept'
                    WHEN NOT has_asn THEN 'error'
                    WHEN first_shipment IS NULL THEN 'no_id'
                    ELSE 'filled' END"""

_STATUS = f"""CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN size(lines) = 0 THEN 'no_lines'
    WHEN exists(lines.detail.qty, qty -> qty NOT RLIKE {_QUANTITY}) THEN 'bad_quantity'
    WHEN size(array_distinct(lines.shipment)) > 1 THEN 'several_shipments'
    ELSE 'ok' END"""


def with_body_columns(messages: DataFrame, with_names: bool = False) -> DataFrame:
    """Return notices with `lines` and `BODY_COLUMNS`, which depend only on message type and body.

    Item names and order IDs are parsed only if `with_names` is set, as totals do not need them.
    `raw_text` holds the body of an invalid notice and is null otherwise.
    """
    item_fields, order_fields = (
        ({"name": "ItemName"}, {"name": "PurchaseOrderID"}) if with_names else ({}, {})
    )
    carton_fields = {
        "number": "LPNID",
        "details": AllElements("LPNDetail", _CARTON_LINE | item_fields),
    }
    body_fields = {
        "cartons": AllElements("LPN", carton_fields),
        "details": AllElements("ASNDetail", _ORDER_LINE | order_fields),
    }
    carton_count = "CAST(size(array_compact(array_distinct(lines.carton))) AS BIGINT)"
    notices = repartition_small_input(messages.where(IS_NOTICE))
    return (
        with_xml_fields(
            notices, "xml_body", {"asns": AllElements(_ASN, _HEAD | body_fields)}
        )
        .selectExpr("*", f"explode(array({_LINES})) AS lines")
        .selectExpr(
            "*",
            "(size(asns) > 0) IS TRUE AS has_asn",
            "get(asns, 0).shipment AS first_shipment",
            f"{_STATUS} AS status",
            f"IF(status = 'ok' AND msg_type = '{CARTON_NOTICE}', {carton_count}, NULL) AS cartons",
            f"IF(status = 'ok', {_TOTAL_QUANTITY}, NULL) AS quantity",
            "IF(status = 'ok', NULL, xml_body) AS raw_text",
        )
    )


def with_reference(notices: DataFrame) -> DataFrame:
    """Backfill `reference_id` on log rows with `BODY_COLUMNS`; record the result in `outcome`."""
    return notices.withColumns(
        {"outcome": F.expr(_OUTCOME), "reference_id": F.expr(_REFERENCE)}
    )


def parse_notices(messages: DataFrame, with_names: bool = False) -> DataFrame:
    """Return each notice's lines, status, backfilled reference and outcome, keeping duplicates."""
    output_cols = (
        "msg_type",
        "outcome",
        "reference_id",
        "created_dttm",
        "status",
        "lines",
        "raw_text",
    )
    return with_reference(with_body_columns(messages, with_names)).select(
        "message_id", *output_cols
    )


def compute_message_totals(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per notice with its status and, if valid, its carton count and quantity."""
    output_cols = (
        "msg_type",
        "reference_id",
        "created_dttm",
        "status",
        "cartons",
        "quantity",
    )
    parsed = with_reference(with_body_columns(messages))
    return parsed.select("message_id", *output_cols, *extra_cols).distinct()


def flatten_lines(notices: DataFrame) -> DataFrame:
    """Explode notices parsed using `with_names` into line rows, numbered in document order."""
    return notices.selectExpr("*", "posexplode(lines) AS (place, line)").selectExpr(
        "message_id",
        "place + 1 AS seq_no",
        "msg_type",
        f"line.shipment AS {SHIPMENT}",
        "line.carton AS carton_number",
        f"IF(msg_type = '{CARTON_NOTICE}', line.detail.name, NULL) AS item_name",
        f"IF(msg_type = '{ORDER_NOTICE}', line.detail.name, NULL) AS order_number",
        f"try_cast(regexp_substr(line.detail.qty, {_QUANTITY}) AS INT) AS shipped_qty",
    )


def get_unchanged_references(messages: DataFrame) -> DataFrame:
    """Return distinct messages that need no reference backfill, without reading their bodies."""
    return (
        messages.where(f"NOT {NEEDS_REFERENCE}")
        .selectExpr("message_id", "nullif(msg_type, '') AS msg_type", "reference_id")
        .distinct()
        .selectExpr("*", "'kept' AS outcome")
    )


def filter_candidate_messages(
    message_log: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Keep log rows that reference one of `shipments` or have an unresolved reference."""
    shipment_keys = shipments.selectExpr(
        f"{SHIPMENT} AS reference_id", "true AS wanted"
    )
    flagged = join_dimension(
        message_log, shipment_keys, "reference_id", row_id=["message_id"]
    )
    return flagged.where(f"wanted OR {UNRESOLVED_REFERENCE}").drop("wanted")


def with_invoice_date(notices: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join each notice to `shipments` to add the shipment number and `invoice_date`."""
    invoice_dates = shipments.selectExpr(
        SHIPMENT, f"{SHIPMENT} AS reference_id", "invoice_date"
    )
    return skew_join(notices, invoice_dates, ["reference_id"], ["message_id"])


def sum_notices(notice_totals: DataFrame) -> DataFrame:
    """Aggregate valid post-invoice notices into per-shipment counts and totals by notice type."""
    is_carton_notice = f"msg_type = '{CARTON_NOTICE}'"
    is_order_notice = f"msg_type = '{ORDER_NOTICE}'"
    return aggregate_by_key(
        notice_totals.where(IS_VALID_AFTER_INVOICE),
        [SHIPMENT],
        f"count_if({is_carton_notice}) AS lpn_notices",
        f"sum(IF({is_carton_notice}, cartons, 0)) AS asn_cartons",
        f"sum(IF({is_carton_notice}, quantity, 0)) AS lpn_qty",
        f"count_if({is_order_notice}) AS po_notices",
        f"sum(IF({is_order_notice}, quantity, 0)) AS po_qty",
    )


def with_notice_sums(df: DataFrame, notice_sums: DataFrame) -> DataFrame:
    """Left join the `sum_notices` aggregates by shipment, using 0 where there are no notices."""
    return df.join(notice_sums, SHIPMENT, "left").fillna(dict.fromkeys(SUM_COLUMNS, 0))


def find_duplicate_notices(messages: DataFrame) -> DataFrame:
    """Return valid notices whose lines exactly match an earlier notice for the same shipment."""
    dedup_keys = ["reference_id", "msg_type", "content"]
    notices = materialize(
        parse_notices(messages, with_names=True)
        .where("status = 'ok' AND reference_id IS NOT NULL")
        .selectExpr(
            "message_id",
            "reference_id",
            "msg_type",
            "unhex(sha2(to_json(lines), 256)) AS content",
            "created_dttm",
            f"{_TOTAL_QUANTITY} AS quantity",
        )
        .distinct()
    )
    sort_key = "struct(created_dttm IS NULL, created_dttm, message_id)"
    originals = first_by(
        notices,
        dedup_keys,
        sort_key,
        ["message_id AS original_id"],
        "count(*) AS sendings",
    )
    return (
        skew_join(
            notices,
            originals.where("sendings > 1"),
            dedup_keys,
            ["message_id"],
            "inner",
        )
        .where("message_id != original_id")
        .select(
            "message_id",
            "original_id",
            "msg_type",
            "reference_id",
            "created_dttm",
            "quantity",
        )
    )


def find_carton_discrepancies(
    invoiced: DataFrame, cartons: DataFrame, lines: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return cartons of invoiced shipments whose loaded quantity differs from the ASN quantity.

    `notices` must hold deduplicated carton-level notices from `parse_notices`.
    """
    join_keys = [SHIPMENT, "carton_number"]
    asn_totals = aggregate_by_key(
        with_invoice_date(notices, invoiced)
        .where(IS_VALID_AFTER_INVOICE)
        .selectExpr(SHIPMENT, "inline(lines)")
        .where("carton IS NOT NULL")
        .withColumnRenamed("carton", "carton_number"),
        join_keys,
        "sum(coalesce(try_cast(detail.qty AS INT), 0)) AS asn_qty",
    )
    loaded = cartons.where(ON_BOARD).selectExpr(
        "lpn_id", SHIPMENT, "tc_lpn_id AS carton_number"
    )
    loaded = skew_join(
        loaded, invoiced.select(SHIPMENT), [SHIPMENT], ["lpn_id"], "left_semi"
    )
    units = aggregate_by_key(lines, ["lpn_id"], "sum(coalesce(size_value, 0)) AS units")
    warehouse_totals = aggregate_by_key(
        loaded.join(units, "lpn_id"), join_keys, "sum(units) AS warehouse_qty"
    )
    return (
        warehouse_totals.join(asn_totals, join_keys, "full")
        .where("warehouse_qty IS DISTINCT FROM asn_qty")
        .selectExpr(
            "*",
            """CASE WHEN asn_qty IS NULL THEN 'not_announced'
                    WHEN warehouse_qty IS NULL THEN 'not_on_board'
                    ELSE 'quantity' END AS issue""",
        )
    )
