"""Parse results and errors from carrier service responses.

Every parser deduplicates redelivered messages and sets `raw_text` to the original message on the
first row of each response whose outcome is not 'ok'.
"""

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.functions.text import parse_digits, is_decimal, is_in
from loadbay.functions.xml_reader import (
    AllElements,
    FirstElement,
    Layout,
    with_xml_fields,
)
from loadbay.operators.sizing import repartition_small_input

# The service's only failure indicator is this substring, which can appear anywhere in the message.
HAS_ERROR = "(contains(message, 'ERROR') IS TRUE)"

# Most load responses are logged under the manifest context, so reclassify them by content.
OPERATION = f"""IF(message_context = '{codes.MANIFEST_CONTEXT}'
    AND contains(message, 'LoadShipUnitsResponse'), '{codes.LOAD_CONTEXT}', message_context)"""

_ERROR = FirstElement(
    "ERROR",
    {
        "number": "Number",
        "text": "Description",
        "carton": "CartonNumber",
        "trailer": "TrailerNumber",
    },
)

_CREATED_UNIT = FirstElement(
    "SHIP_UNIT_SHIP_INFO",
    {
        "carton": "CartonNumber",
        "via": "ShipVia",
        "tracking": "TrackingNumber",
        "url": "LABEL/LabelURL",
    },
)

# Placeholder recorded when a manifest response contains no report.
_NO_REPORT = "named_struct('type', 'CARRIER', 'url', 'No URL in Response')"

_RAW_TEXT = "IF(outcome = 'ok', NULL, message) AS raw_text"


def create_responses(messages: DataFrame) -> DataFrame:
    """Return one row per created unit, or per rejected unit if the message reports any error."""
    layout = {
        "units": AllElements(
            "SHIP_UNIT_SHIP_INFO_ROW", {"error": _ERROR, "info": _CREATED_UNIT}
        )
    }
    parsed = _read(
        messages,
        codes.CREATE_CONTEXT,
        "CreateShipUnits",
        "CREATE_SHIP_UNIT_DOC",
        layout,
    )
    reported_units_sql = "filter(doc.units, unit -> IF(failed, unit.error IS NOT NULL, unit.info IS NOT NULL))"
    return (
        parsed.selectExpr("*", f"{reported_units_sql} AS told")
        .selectExpr(
            "req_resp_id",
            "created_dttm",
            "told",
            "IF(size(told) > 0, IF(failed, 'error', 'ok'), 'unreadable') AS outcome",
            _RAW_TEXT,
        )
        .distinct()
        .selectExpr("*", "posexplode_outer(told) AS (place, unit)")
        .selectExpr(
            "req_resp_id",
            "coalesce(place, 0) + 1 AS seq_no",
            "created_dttm",
            "outcome",
            "IF(outcome = 'ok', unit.info.carton, unit.error.carton) AS carton_number",
            "IF(outcome = 'ok', unit.info.via, NULL) AS ship_via",
            "IF(outcome = 'ok', unit.info.tracking, NULL) AS tracking_nbr",
            "IF(outcome = 'ok', unit.info.url, NULL) AS label_url",
            "unit.error.number AS error_number",
            "unit.error.text AS error_text",
            "IF(seq_no = 1, raw_text, NULL) AS raw_text",
        )
    )


def cancel_responses(messages: DataFrame) -> DataFrame:
    """Return one row per cancel response, with the carton number it confirms or rejects."""
    layout = {
        "unit": FirstElement(
            "SHIP_UNIT_RESULT_ROW", {"carton": "CartonNumber", "error": _ERROR}
        )
    }
    parsed = _read(
        messages,
        codes.CANCEL_CONTEXT,
        "CancelShipUnits",
        "SHIP_UNIT_RESULT_DOC",
        layout,
    )
    return (
        parsed.selectExpr(
            "*", "coalesce(doc.unit.carton, doc.unit.error.carton) AS carton_number"
        )
        .selectExpr(
            "req_resp_id",
            "created_dttm",
            "IF(failed, 'error', IF(carton_number IS NULL, 'unreadable', 'ok')) AS outcome",
            "carton_number",
            "IF(failed, '1', carton_number) AS result_value",
            _RAW_TEXT,
        )
        .distinct()
    )


def parse_carton_responses(messages: DataFrame) -> DataFrame:
    """Union create and cancel responses. Filtering on `is_cancel` prunes the other branch."""
    creates = create_responses(messages).selectExpr("*", "false AS is_cancel")
    cancels = cancel_responses(messages).selectExpr(
        "* EXCEPT (result_value)", "1 AS seq_no", "true AS is_cancel"
    )
    responses = creates.unionByName(cancels, allowMissingColumns=True)
    return responses.selectExpr("*", "false AS is_recovery")


def label_answers(responses: DataFrame) -> DataFrame:
    """Parse get-label responses into the `parse_carton_responses` schema.

    Get-label responses have the same format as create responses.
    """
    messages = responses.selectExpr(
        "*", f"'{codes.CREATE_CONTEXT}' AS message_context", "'RESPONSE' AS msg_type"
    )
    return create_responses(messages).selectExpr(
        "*", "false AS is_cancel", "true AS is_recovery"
    )


def load_responses(messages: DataFrame) -> DataFrame:
    """Return one row per load response, with the loaded carton count or an error code."""
    trailer_info = FirstElement(
        "TRAILER_INFO", {"number": "TotalUnitCount", "trailer": "TrailerNumber"}
    )
    layout = {"error": _ERROR, "info": trailer_info}
    parsed = _read(
        messages, codes.LOAD_CONTEXT, "LoadShipUnits", "LOAD_SHIP_UNITS_DOC", layout
    )
    return _extract_trailer_results(parsed, "doc.info").distinct()


def parse_manifest_totals(messages: DataFrame) -> DataFrame:
    """Return the accepted carton count and weight in pounds per successful manifest response."""
    parsed = _parse_manifests(
        messages, {"units": "TotalShipUnitCount", "weight": "TotalWeight"}
    )
    totals = _extract_trailer_results(
        parsed,
        "doc",
        f"{parse_digits('doc.units', 9)} AS manifested_cartons",
        f"IF({is_decimal('doc.weight')}, try_cast(doc.weight AS DECIMAL(23, 4)), NULL) "
        "AS manifested_weight",
    )
    return totals.where("outcome = 'ok'").drop("raw_text").distinct()


def manifest_responses(messages: DataFrame) -> DataFrame:
    """Return one row per report for successful manifest responses, otherwise one per response."""
    report_layout = {"type": "Type", "url": "ReportURL"}
    parsed = _parse_manifests(
        messages, {"reports": AllElements("REPORT", report_layout)}
    )
    reports_sql = f"IF(size(doc.reports) > 0, doc.reports, array({_NO_REPORT}))"
    return (
        _extract_trailer_results(
            parsed, "doc", f"IF(outcome = 'ok', {reports_sql}, NULL) AS reports"
        )
        .distinct()
        .selectExpr("*", "posexplode_outer(reports) AS (place, report)")
        .selectExpr(
            "req_resp_id",
            "coalesce(place, 0) + 1 AS seq_no",
            "created_dttm",
            "outcome",
            "tc_shipment_id",
            "result_code",
            "report.type AS report_type",
            "report.url AS report_url",
            "raw_text",
        )
    )


def _read(
    messages: DataFrame,
    context: str,
    operation: str,
    document_element: str,
    layout: Layout,
) -> DataFrame:
    """Parse one operation's responses, adding a `failed` flag and the result document as `doc`."""
    contexts = (
        [context, codes.MANIFEST_CONTEXT]
        if context == codes.LOAD_CONTEXT
        else [context]
    )
    responses = (
        messages.where(
            f"msg_type = 'RESPONSE' AND {is_in('message_context', contexts)}"
        )
        .where(f"{OPERATION} = '{context}'")
        .selectExpr("req_resp_id", "created_dttm", "message", f"{HAS_ERROR} AS failed")
    )
    path = f"Envelope/Body/{operation}Response/{operation}Result/{document_element}"
    return with_xml_fields(
        repartition_small_input(responses),
        "message",
        {"doc": FirstElement(path, layout)},
    )


def _parse_manifests(messages: DataFrame, details: Layout) -> DataFrame:
    layout = {
        "error": _ERROR,
        "number": "TotalErrorCount",
        "trailer": "TrailerNumber",
        **details,
    }
    return _read(
        messages,
        codes.MANIFEST_CONTEXT,
        "ManifestTrailer",
        "MANIFEST_RESULTS_DOC",
        layout,
    )


def _extract_trailer_results(
    read: DataFrame, success_path: str, *extra_columns: str
) -> DataFrame:
    """Extract outcome, trailer and result code from `doc.error` or the struct at `success_path`."""
    number_sql = parse_digits(f"IF(failed, doc.error.number, {success_path}.number)", 9)
    return read.selectExpr("*", f"CAST({number_sql} AS INT) AS number").selectExpr(
        "req_resp_id",
        "created_dttm",
        "IF(number IS NULL, 'unreadable', IF(failed, 'error', 'ok')) AS outcome",
        f"""CASE outcome WHEN 'ok' THEN {success_path}.trailer
                         WHEN 'error' THEN doc.error.trailer END AS tc_shipment_id""",
        f"""CASE outcome WHEN 'ok' THEN number
                         WHEN 'error' THEN IF(number = {codes.ALREADY_LOADED}, -number, 0)
            END AS result_code""",
        _RAW_TEXT,
        *extra_columns,
    )
