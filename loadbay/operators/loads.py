"""Batch a trailer's cartons into carrier load requests and reconcile the responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions import xml_writer as xml
from loadbay.functions.text import parse_digits
from loadbay.operators.cartons import SHIPPED
from loadbay.operators.grouping import last_by, aggregate_by_key
from loadbay.operators.joins import skew_join, prefilter
from loadbay.operators.ordering import explode_sequence, with_rank
from loadbay.operators.shipments import CARRIER, SHIPMENT, carton_counts

LOADABLE = f"""tc_company_id = 1 AND inbound_outbound_indicator = 'O'
    AND lpn_facility_status >= {codes.LOADED} AND {SHIPMENT} IS NOT NULL"""


def assign_load_parts(cartons: DataFrame, part_size: int) -> DataFrame:
    """Rank each shipment's loaded cartons by number and split them into parts of `part_size`."""
    loadable_cartons = cartons.where(LOADABLE).select("lpn_id", "tc_lpn_id", SHIPMENT)
    return with_rank(
        loadable_cartons, "carton_rank", [SHIPMENT], ["tc_lpn_id"], ["lpn_id"]
    ).selectExpr(
        *loadable_cartons.columns,
        "carton_rank",
        f"{_part_count_sql('carton_rank', part_size)} AS part_num",
    )


def with_expected_load(
    trailers: DataFrame, shipments: DataFrame, cartons: DataFrame
) -> DataFrame:
    """Add `expected` (the shipped carton count, or a reason code if none) and the `parts` count."""
    expected_counts = carton_counts(shipments, cartons).selectExpr(
        SHIPMENT, "coalesce(count_code, 0) AS expected"
    )
    part_count_expr = _part_count_sql(
        "greatest(expected, 0)", codes.CARTONS_PER_REQUEST
    )
    return (
        trailers.join(expected_counts, SHIPMENT, "left")
        .fillna({"expected": codes.SHIPMENT_NOT_FOUND})
        .selectExpr("*", f"{part_count_expr} AS parts")
    )


def load_requests(
    trailers: DataFrame, shipments: DataFrame, cartons: DataFrame, part_size: int
) -> DataFrame:
    """Build one load request per part for each trailer from `with_expected_load`."""
    carriers = shipments.selectExpr(SHIPMENT, f"{CARRIER} AS carrier")
    trailers_with_carrier = trailers.select(SHIPMENT, "parts").join(carriers, SHIPMENT)
    request_parts = explode_sequence(trailers_with_carrier, "part", "parts").selectExpr(
        SHIPMENT, "carrier", "CAST(part AS INT) AS part_num"
    )
    cartons_by_part = aggregate_by_key(
        assign_load_parts(prefilter(cartons, trailers, SHIPMENT), part_size),
        [SHIPMENT, "part_num"],
        "sort_array(collect_list(tc_lpn_id)) AS numbers",
    )
    warehouse_xml = xml.literal_elements(DistributionCenter=codes.WAREHOUSE)
    carrier_xml = F.when(
        F.expr("carrier IS NOT NULL"), xml.field_elements(CarrierID="carrier")
    )
    payload = xml.element(
        "LOAD_SHIP_UNITS_PARAMS",
        xml.element(
            "TRAILER",
            warehouse_xml,
            xml.field_elements(TrailerNumber=SHIPMENT),
            carrier_xml,
        ),
        xml.repeated_elements("CartonNumber", "numbers"),
        warehouse_xml,
    )
    session_id_expr = parse_digits(f"substr({SHIPMENT} || part_num, 3, 9)", 9)
    return (
        request_parts.join(cartons_by_part, [SHIPMENT, "part_num"], "left")
        .withColumn("payload", payload)
        .selectExpr(
            SHIPMENT,
            "part_num",
            "coalesce(array_size(numbers), 0) AS carton_count",
            f"{session_id_expr} AS session_id",
            "payload",
        )
    )


def with_sent_cartons(
    trailers: DataFrame, cartons: DataFrame, part_size: int
) -> DataFrame:
    """Add each trailer's loaded carton counts within its `parts` (sent) and beyond (unsent)."""
    counts_by_part = (
        assign_load_parts(cartons, part_size).groupBy(SHIPMENT, "part_num").count()
    )
    part_limits = trailers.select(SHIPMENT, "parts")
    counts_by_trailer = aggregate_by_key(
        skew_join(
            counts_by_part,
            part_limits,
            [SHIPMENT],
            ["part_num"],
            "inner",
            keyed_like=cartons,
        ),
        [SHIPMENT],
        "sum(count) FILTER (WHERE part_num <= parts) AS sent_cartons",
        "sum(count) FILTER (WHERE part_num > parts) AS unsent_cartons",
    )
    return trailers.join(counts_by_trailer, SHIPMENT, "left").fillna(
        {"sent_cartons": 0, "unsent_cartons": 0}
    )


def reconcile_loads(trailers: DataFrame, load_responses: DataFrame) -> DataFrame:
    """Reconcile trailers from `with_expected_load` with the carrier's reported carton counts."""
    response_summary = aggregate_by_key(
        load_responses,
        [SHIPMENT],
        f"bool_or(result_code = -{codes.ALREADY_LOADED}) AS refused_as_loaded",
        "sum(result_code) AS counted",
    )
    return (
        trailers.join(response_summary, SHIPMENT, "left")
        .selectExpr("*", "expected > 0 AND refused_as_loaded IS TRUE AS already_loaded")
        .selectExpr(
            *trailers.columns,
            """CASE WHEN expected <= 0 THEN 0
                    WHEN already_loaded THEN expected
                    ELSE coalesce(counted, 0) END AS loaded""",
            "already_loaded",
            "loaded = expected AS balanced",
        )
    )


def reconcile_manifests(manifests: DataFrame, cartons: DataFrame) -> DataFrame:
    """Compare each trailer's latest `parse_manifest_totals` row with its shipped carton totals."""
    latest_manifests = last_by(
        manifests.where(f"{SHIPMENT} IS NOT NULL"),
        [SHIPMENT],
        "struct(created_dttm, req_resp_id)",
        ["req_resp_id", "manifested_cartons", "manifested_weight"],
    )
    shipped_totals = aggregate_by_key(
        cartons.where(SHIPPED),
        [SHIPMENT],
        "count(*) AS shipped_cartons",
        "sum(IF(weight > 0, weight, estimated_weight)) AS shipped_weight",
    )
    return (
        latest_manifests.join(shipped_totals, SHIPMENT, "left")
        .fillna({"shipped_cartons": 0})
        .selectExpr(
            "*",
            "manifested_cartons - shipped_cartons AS carton_gap",
            "manifested_weight - shipped_weight AS weight_gap",
        )
    )


def derive_invoice_states(
    reconciled_trailers: DataFrame,
    manifests: DataFrame,
    new_reports: DataFrame,
    docs: DataFrame,
) -> DataFrame:
    """Derive each reconciled trailer's manifest state: manifested, failed or waiting."""
    response_summary = aggregate_by_key(
        manifests,
        [SHIPMENT],
        "max_by(result_code, struct(created_dttm, req_resp_id)) AS manifest_code",
        "bool_or(outcome = 'error') AS refused",
    )
    existing_reports = docs.where(f"doc_type = '{codes.REPORT_DOC}'").selectExpr(
        "object_id", "false"
    )
    report_counts = aggregate_by_key(
        new_reports.selectExpr(f"object_id AS {SHIPMENT}", "true AS is_new").union(
            existing_reports
        ),
        [SHIPMENT],
        "count_if(is_new) AS added",
    )
    return (
        reconciled_trailers.join(response_summary, SHIPMENT, "left")
        .join(report_counts, SHIPMENT, "left")
        .selectExpr(
            SHIPMENT,
            "expected",
            "loaded",
            "balanced",
            "manifest_code",
            "coalesce(added, 0) AS new_reports",
            """CASE WHEN added IS NOT NULL THEN 'manifested'
                    WHEN refused THEN 'failed'
                    ELSE 'waiting' END AS trailer_state""",
        )
    )


def _part_count_sql(count_expr: str, part_size: int) -> str:
    return f"CAST(({count_expr} + {part_size - 1}) div {part_size} AS INT)"
