"""Build XML payloads and SOAP envelopes for carrier service requests."""

from typing import NamedTuple
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions import xml_writer as xml
from loadbay.functions.text import parse_digits, render_template
from loadbay.operators.addresses import with_delivery_address, with_return_address
from loadbay.operators.cartons import (
    INTERNATIONAL,
    get_first_carton_per_number,
    compute_packing_totals,
)
from loadbay.operators.commands import is_list, list_elements_sql, explode_carton_lists
from loadbay.operators.customs import build_declarations
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import skew_join
from loadbay.operators.labels import LABEL_INPUTS, label_markup, live_labels, with_label
from loadbay.operators.ship_via import RULE_INPUTS, with_chosen_via

# UNIT_INPUTS: carton columns in every create request. REQUEST_INPUTS: those any request type needs.
UNIT_INPUTS = (
    "o_facility_alias_id",
    "d_facility_alias_id",
    "order_id",
    "estimated_weight",
    "weight",
    "ship_via",
)
REQUEST_INPUTS = tuple(
    dict.fromkeys((*UNIT_INPUTS, *RULE_INPUTS, *LABEL_INPUTS, "tc_parent_lpn_id"))
)

# Single-carton requests are logged with the carton number as their session ID.
CARTON_SESSION = parse_digits("command_value", 18)

# Maps each message context to its service operation and parameter wrapper element.
OPERATIONS = {
    codes.CREATE_CONTEXT: ("CreateShipUnits", "CreateShipUnitsParams"),
    codes.CANCEL_CONTEXT: ("CancelShipUnits", "ShipUnitList"),
    codes.GET_LABEL_CONTEXT: ("GetShipUnitLabel", "ShipUnitList"),
    codes.LOAD_CONTEXT: ("LoadShipUnits", "LoadShipUnitsParam"),
    codes.MANIFEST_CONTEXT: ("ManifestTrailer", None),
}


class Namespaces(NamedTuple):
    """XML namespaces for the SOAP envelope, the service operations and their parameters."""

    soap: str = "http://schemas.xmlsoap.org/soap/envelope/"
    service: str = "urn:example:carrier"
    schema: str = "urn:example:carrier:schema"


def build_soap_envelope(context: str, namespaces: Namespaces) -> Column:
    """Wrap each row's payload and session_id in a SOAP envelope."""
    operation, params_element = OPERATIONS[context]
    if params_element:
        opening_tag = f"<svc:{params_element} xmlns={quoteattr(namespaces.schema)}>"
        arguments = F.concat(
            F.lit(opening_tag), "payload", F.lit(f"</svc:{params_element}>")
        )
    else:
        # The payload's root element is the operation itself, so its children are the arguments.
        arguments = F.regexp_replace("payload", f"^<{operation}>|</{operation}>$", "")
    service_ns = quoteattr(namespaces.service)
    return F.concat(
        F.lit(
            f"<env:Envelope xmlns:env={quoteattr(namespaces.soap)} xmlns:svc={service_ns}>"
            f"<env:Header/><env:Body><svc:{operation} xmlns={service_ns}>"
        ),
        xml.field_elements(**{"svc:SessionID": "session_id"}),
        arguments,
        F.lit(f"</svc:{operation}></env:Body></env:Envelope>"),
    )


def packed(cartons: DataFrame, lines: DataFrame, how: str = "inner") -> DataFrame:
    """Add units, declared_value and `is_packed`. Only cartons with lines can be requested."""
    totals = compute_packing_totals(lines).selectExpr(
        "lpn_id", "units", "declared_value", "true AS is_packed"
    )
    return cartons.join(totals, "lpn_id", how)


def get_requested_cartons(
    commands: DataFrame, cartons: DataFrame, lines: DataFrame, delimiter: str = ","
) -> DataFrame:
    """Return one carton, packed or not, per number in single- or multi-carton create commands."""
    numbers = commands.selectExpr(
        f"explode({list_elements_sql(delimiter)}) AS tc_lpn_id"
    ).distinct()
    requested_cartons = get_first_carton_per_number(cartons, *REQUEST_INPUTS).join(
        numbers, "tc_lpn_id", "left_semi"
    )
    return packed(requested_cartons, lines, "left")


def with_domestic_payload(cartons: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add a create request payload to each packed carton, using the carton's own ship via."""
    addressed = with_delivery_address(cartons, facilities)
    return addressed.withColumn(
        "payload", _build_create_payload(_build_domestic_unit("ship_via"))
    )


def with_labelled_payload(
    cartons: DataFrame,
    facilities: DataFrame,
    setup: DataFrame,
    ship_via: str | None = None,
) -> DataFrame:
    """Add chosen_via, label and a create request payload embedding the label to each packed carton.

    If provided, `ship_via` overrides the ship via selected by the routing rules.
    """
    if ship_via is None:
        routed = with_chosen_via(cartons, setup)
    else:
        routed = cartons.withColumn("chosen_via", F.lit(ship_via))
    label = xml.element("DataXML", xml.field_elements(Label4By2=label_markup()))
    unit = _build_domestic_unit(
        "chosen_via", F.when(F.expr("label IS NOT NULL"), label)
    )
    addressed = with_delivery_address(with_label(routed, facilities, setup), facilities)
    return addressed.withColumn("payload", _build_create_payload(unit))


def with_international_payload(cartons: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add an international create request payload, including return address and reference notes.

    `cartons` must be packed and have a customs_xml column.
    """
    notes = {
        "REFERENCE1": "tc_lpn_id",
        "REFERENCE2": render_template("{tc_lpn_id}{d_facility_alias_id}"),
    }
    unit = xml.element(
        "SHIP_UNIT",
        *_build_common_unit_fields(),
        xml.field_elements(
            OutboundPalletID="tc_parent_lpn_id",
            ShipVia="ship_via",
            ShipPointID="shippoint_id",
            Weight="weight",
            DeclaredValue="declared_value",
        ),
        "delivery_xml",
        "return_xml",
        "customs_xml",
        xml.element(
            "REFERENCE_NOTES",
            *(
                _build_reference_note(note_type, value)
                for note_type, value in notes.items()
            ),
        ),
    )
    addressed = with_return_address(
        with_delivery_address(cartons, facilities), facilities
    )
    return addressed.withColumn("payload", _build_create_payload(unit))


def build_multi_carton_requests(
    commands: DataFrame,
    requested_cartons: DataFrame,
    facilities: DataFrame,
    delimiter: str = ",",
) -> DataFrame:
    """Build one request per multi-carton create command, including only its packed cartons.

    `requested_cartons` is the output of `get_requested_cartons`. The units collected per request
    are bounded by the length of that command's carton list.
    """
    exploded = explode_carton_lists(commands, delimiter).withColumnRenamed(
        "carton_number", "tc_lpn_id"
    )
    joined = skew_join(
        exploded,
        requested_cartons.where("is_packed"),
        ["tc_lpn_id"],
        ["feed_id", "seq_no"],
    )
    # Repartition before rendering so that raw column values are shuffled instead of XML.
    units = with_delivery_address(joined.repartition("feed_id"), facilities).withColumn(
        "unit", F.when(F.expr("lpn_id IS NOT NULL"), _build_domestic_unit("ship_via"))
    )
    sorted_units_sql = "sort_array(collect_list(struct(tc_lpn_id, unit)) FILTER (WHERE unit IS NOT NULL))"
    return aggregate_by_key(
        units, ["feed_id"], f"{sorted_units_sql}.unit AS units"
    ).select(
        "feed_id",
        F.size("units").alias("unit_count"),
        _build_create_payload("units").alias("payload"),
    )


def build_single_carton_requests(
    packed_cartons: DataFrame,
    lines: DataFrame,
    facilities: DataFrame,
    bom: DataFrame,
    setup: DataFrame,
    ship_via: str | None = None,
) -> DataFrame:
    """Build a payload per `packed` carton number, with `way` set to domestic or international."""
    domestic_cartons = packed_cartons.where(f"NOT {INTERNATIONAL}")
    domestic_requests = with_labelled_payload(
        domestic_cartons, facilities, setup, ship_via
    )
    declarations = build_declarations(
        packed_cartons.where(INTERNATIONAL), lines, bom, setup
    )
    international_requests = with_international_payload(declarations, facilities)
    return domestic_requests.selectExpr(
        "tc_lpn_id", "'domestic' AS way", "payload"
    ).union(
        international_requests.selectExpr("tc_lpn_id", "'international'", "payload")
    )


def build_create_requests(
    commands: DataFrame,
    requested_cartons: DataFrame,
    lines: DataFrame,
    facilities: DataFrame,
    bom: DataFrame,
    setup: DataFrame,
    ship_via: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Route each create command to its request type, or reject it with a `reason`.

    `requested_cartons` is the output of `get_requested_cartons`. If provided, `ship_via` overrides
    every carton's ship via, so it also determines whether a request is domestic or international.
    """
    if ship_via is not None:
        requested_cartons = requested_cartons.withColumn("ship_via", F.lit(ship_via))
    payloads = build_single_carton_requests(
        requested_cartons.where("is_packed"), lines, facilities, bom, setup, ship_via
    )
    empty_cartons = requested_cartons.where("is_packed IS NULL").selectExpr(
        "tc_lpn_id", "'empty_carton'", "NULL"
    )
    payload_lookup = payloads.union(empty_cartons).withColumnRenamed(
        "tc_lpn_id", "command_value"
    )
    single_commands = commands.where(f"NOT {is_list(delimiter)}")
    single_requests = skew_join(
        single_commands, payload_lookup, ["command_value"], ["feed_id"]
    ).selectExpr(
        "feed_id",
        "IF(payload IS NULL, 'rejected', way) AS route",
        "IF(payload IS NULL, 0, 1) AS unit_count",
        f"{CARTON_SESSION} AS session_id",
        "payload",
        "IF(payload IS NULL, coalesce(way, 'unknown_carton'), NULL) AS reason",
    )
    multi_requests = build_multi_carton_requests(
        commands, requested_cartons, facilities, delimiter
    )
    return single_requests.unionByName(
        multi_requests.selectExpr("*", "'multi' AS route"), allowMissingColumns=True
    )


def build_cancel_requests(commands: DataFrame) -> DataFrame:
    """Build a cancel request for the carton in each command."""
    return commands.withColumn("payload", _build_carton_list_params()).selectExpr(
        "feed_id",
        "command_type",
        "command_value AS carton_number",
        f"{CARTON_SESSION} AS session_id",
        "payload",
    )


def build_label_requests(
    commands: DataFrame, cartons: DataFrame, docs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build a get-label request per command; `outcome` indicates whether a refetch is needed."""
    label_lookup = (
        get_first_carton_per_number(cartons, "tracking_nbr")
        .join(live_labels(docs), "tc_lpn_id", "left")
        .selectExpr(
            "tc_lpn_id AS command_value",
            "lpn_id",
            "nullif(tracking_nbr, '0') AS tracking_nbr",
            "IF(startswith(doc_url, 'http'), doc_url, NULL) AS label_url",
        )
    )
    return (
        skew_join(commands, label_lookup, ["command_value"], ["feed_id"])
        .withColumn("payload", _build_carton_list_params(TrackingNumber="tracking_nbr"))
        .selectExpr(
            "feed_id",
            "command_value AS carton_number",
            """CASE WHEN lpn_id IS NULL THEN 'unknown_carton'
                    WHEN label_url IS NOT NULL THEN 'has_label'
                    WHEN tracking_nbr IS NULL THEN 'untracked'
                    ELSE 'requested' END AS outcome""",
            "tracking_nbr",
            "label_url",
            f"{CARTON_SESSION} AS session_id",
            "payload",
            *extra_columns,
        )
    )


def build_manifest_requests(commands: DataFrame) -> DataFrame:
    """Build a request to close the manifest of the trailer in each command."""
    payload = xml.element(
        "ManifestTrailer",
        xml.field_elements(TrailerNumber="command_value"),
        xml.literal_elements(DistributionCenter=codes.WAREHOUSE),
    )
    return commands.withColumn("payload", payload).selectExpr(
        "feed_id",
        "command_type",
        "command_value AS tc_shipment_id",
        f"{parse_digits('substr(command_value, 3, 8)', 8)} AS session_id",
        "payload",
    )


def _build_create_payload(units: Column | str) -> Column:
    return xml.element(
        "CREATE_SHIP_UNITS_PARAMS",
        units,
        xml.literal_elements(LabelOutputFileType="Buffer"),
    )


def _build_common_unit_fields() -> list[Column]:
    return [
        xml.field_elements(
            CartonNumber="tc_lpn_id",
            DistributionCenter="o_facility_alias_id",
            OrderNumber="order_id",
            Quantity="units",
            EstimatedWeight="estimated_weight",
        ),
        xml.literal_elements(BillingAccountID=codes.WAREHOUSE, Status="LABELED"),
    ]


def _build_domestic_unit(ship_via_column: str, *extra_elements: Column) -> Column:
    routing = xml.field_elements(ShipVia=ship_via_column, Weight="weight")
    return xml.element(
        "SHIP_UNIT",
        *_build_common_unit_fields(),
        routing,
        *extra_elements,
        "delivery_xml",
    )


def _build_reference_note(note_type: str, value: str) -> Column:
    return xml.element(
        "SHIP_UNIT_REFERENCE_NOTES",
        xml.literal_elements(ReferenceNoteType=note_type),
        xml.field_elements(ReferenceNote=value),
    )


def _build_carton_list_params(**extra_fields: str) -> Column:
    return xml.element(
        "SHIP_UNIT_LIST_PARAMS",
        xml.field_elements(CartonNumber="command_value", **extra_fields),
        xml.literal_elements(DistributionCenter=codes.WAREHOUSE),
    )
