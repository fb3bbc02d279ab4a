"""Check full output rows against hand-computed values for a synthetic carton shipped to Canada."""

from datetime import datetime
from decimal import Decimal

import pytest

from loadbay.catalog import jobs
from tests.support.exports import Export
from tests.support.feeds import OUTBOUND
from tests.support.results import values

CARTON = {
    **OUTBOUND,
    "lpn_id": 1,
    "tc_lpn_id": "8012345678",
    "tc_parent_lpn_id": "P1",
    "tc_reference_lpn_id": "CASE9876",
    "tc_shipment_id": "SH1",
    "lpn_facility_status": 90,
    "ship_via": "UCEX",
    "d_facility_id": 10,
    "d_facility_alias_id": "0042",
    "o_facility_alias_id": "ADC",
    "order_id": 500,
    "static_route_id": 7,
    "estimated_weight": Decimal("0.5"),
    "shipped_dttm": datetime(2024, 6, 3, 12, 0, 30),
}

STORE = {
    "facility_alias_id": "0042",
    "facility_id": 10,
    "facility_name": "Quay & Co",
    "address_1": "1 Old Road",
    "city": "Halifax",
    "postal_code": "B3H 0A0",
    "country_code": "CA",
    "store_record": {"address_1": "2 New Road"},
    "intl_params": [
        {"ship_via": "UCEX", "shippoint_id": "SP9", "return_store": "0001"}
    ],
}

DEPOT = {
    "facility_alias_id": "0001",
    "facility_id": 11,
    "contact_surname": "Doe",
    "city": "Erie",
}

TARIFF = {
    "commodity_code": "6109",
    "item_name": "TEE",
    "description": "Shirt",
    "hts_description": "Knit",
    "primary_conv": Decimal("0.5"),
    "primary_uom": "DOZ",
}

DELIVERY_ADDRESS_XML = (
    "<ADDRESS><Class>DELIVER_TO</Class><AddressCode>0042</AddressCode>"
    "<CompanyName>STORE 0042</CompanyName><IndividualName>Quay &amp; Co</IndividualName>"
    "<StreetAddress>2 New Road</StreetAddress><Address1></Address1><Address2></Address2>"
    "<City>Halifax</City><State></State><ZIPCode>B3H 0A0</ZIPCode><Country>CANADA</Country>"
    "<PhoneNumber>B3H 0A0</PhoneNumber></ADDRESS>"
)

RETURN = (
    "<ADDRESS><Class>RETURN</Class><CompanyName>STORE 0001</CompanyName>"
    "<IndividualName> Doe</IndividualName><StreetAddress></StreetAddress><Address1></Address1>"
    "<Address2></Address2><City>Erie</City><State></State><ZIPCode></ZIPCode>"
    "<Country>UNITED STATES</Country><PhoneNumber></PhoneNumber></ADDRESS>"
)

# Weight: 3 packs * 2 components * 8 oz = 3 lb. Quantity: 3 * 0.5 dozen, rounded up to 2.
CUSTOMS_DECLARATION_XML = (
    "<INTERNATIONAL_SHIP_UNIT><CO_GenerationType>HOST</CO_GenerationType>"
    "<CI_GenerationType>HOST</CI_GenerationType><CI_ReasonForExport>Sale</CI_ReasonForExport>"
    "<CI_TermsOfSale>FOB</CI_TermsOfSale><CurrencyCode>USD</CurrencyCode>"
    "<SED_GenerationType>SHIPPING SYSTEM AES</SED_GenerationType>"
    "<SED_PartiesToTransaction>Y</SED_PartiesToTransaction>"
    "<ITEM><ExportClassID>6109</ExportClassID><MasterItemID>TEE</MasterItemID>"
    "<ItemDescription>Shirt</ItemDescription><CI_LineNumber>1</CI_LineNumber>"
    "<CI_OriginISOCountryNumber>604</CI_OriginISOCountryNumber><CI_Quantity>2</CI_Quantity>"
    "<CI_QuantityUM>DOZ</CI_QuantityUM><CI_Weight>3.00000000</CI_Weight>"
    "<CI_UnitPrice>9.99</CI_UnitPrice><TotalAmount>29.97</TotalAmount>"
    "<SED_ScheduleBDescription>Knit</SED_ScheduleBDescription>"
    "<SED_ScheduleBQty>3</SED_ScheduleBQty><SED_ScheduleBUM>DOZ</SED_ScheduleBUM>"
    "<SED_ScheduleBSecondaryQty>2</SED_ScheduleBSecondaryQty>"
    "<SED_ScheduleBSecondaryUM>DOZ</SED_ScheduleBSecondaryUM>"
    "<SED_Weight>3.00000000</SED_Weight></ITEM></INTERNATIONAL_SHIP_UNIT>"
)

REQUEST = (
    "<CREATE_SHIP_UNITS_PARAMS><SHIP_UNIT><CartonNumber>8012345678</CartonNumber>"
    "<DistributionCenter>ADC</DistributionCenter><OrderNumber>500</OrderNumber>"
    "<Quantity>3</Quantity><EstimatedWeight>0.5000</EstimatedWeight>"
    "<BillingAccountID>ADC</BillingAccountID><Status>LABELED</Status>"
    "<OutboundPalletID>P1</OutboundPalletID><ShipVia>UCEX</ShipVia><ShipPointID>SP9</ShipPointID>"
    f"<Weight></Weight><DeclaredValue>29.97</DeclaredValue>{DELIVERY_ADDRESS_XML}{RETURN}{CUSTOMS_DECLARATION_XML}"
    "<REFERENCE_NOTES><SHIP_UNIT_REFERENCE_NOTES><ReferenceNoteType>REFERENCE1</ReferenceNoteType>"
    "<ReferenceNote>8012345678</ReferenceNote></SHIP_UNIT_REFERENCE_NOTES>"
    "<SHIP_UNIT_REFERENCE_NOTES><ReferenceNoteType>REFERENCE2</ReferenceNoteType>"
    "<ReferenceNote>80123456780042</ReferenceNote></SHIP_UNIT_REFERENCE_NOTES></REFERENCE_NOTES>"
    "</SHIP_UNIT><LabelOutputFileType>Buffer</LabelOutputFileType></CREATE_SHIP_UNITS_PARAMS>"
)

LABEL = (
    "^FO20,850^BY4,2.5^B2N,171,N,N,N^FD8012345678^FS^FT20,1050^A0N,23,32^FD8012345678^FS"
    "^FO530,850^GB234,84,2^FS^FT550,915^A0N,68,94^FD9876^FS^FT580,1030^A0N,79,109^FDR7^FS"
    "^FO480,1055^BY2,2.5^B2N,75,N,N,N^FD1231234567811111^FS"
    "^FT480,1165^A0N,23,32^FD123 123 45678 11111^FS^FT70,1160^A0N,79,109^FD0042^FS"
)

LOWER_LABEL_ZPL = (
    "^FO30,950^BY4,2.5^B2N,171,N,N,N^FD8012345678^FS^FT30,1142^A0N,23,32^FD8012345678^FS"
    "^FO540,950^GB234,84,2^FS^FT570,1015^A0N,68,94^FD9876^FS^FT600,1100^A0N,79,109^FDR7^FS"
    "^FO515,1115^BY2,2.5^B2N,75,N,N,N^FD1231234567811111^FS"
    "^FT500,1215^A0N,23,32^FD123 123 45678 11111^FS^FT80,1210^A0N,79,109^FD0042^FS"
)

PRICE, VALUE = Decimal("9.99"), Decimal("29.97")

EXPECTED = {
    "deliver_to_address": [
        (1, "STORE 0042", "B3H 0A0", "CANADA", DELIVERY_ADDRESS_XML)
    ],
    "return_address": [(1, "SP9", "0001", RETURN)],
    "customs_items": [
        (21, 31, 1, 1, "6109", "TEE", "604", 2, "DOZ", 2, "DOZ", 3, PRICE, VALUE)
    ],
    "customs_declaration": [(1, 1, CUSTOMS_DECLARATION_XML)],
    "create_request_international": [(1, "8012345678", VALUE, REQUEST)],
    "carton_label_text": [(1, LABEL, LOWER_LABEL_ZPL)],
    "carrier_volume_rollup": [
        (0, "(all)", "(all)", "(all)", 2, 1, 1, 48, 6),
        (1, "UPS", "(all)", "(all)", 2, 1, 1, 48, 6),
        (2, "UPS", "(none)", "(all)", 1, 1, 0, 0, 0),
        (2, "UPS", "UCEX", "(all)", 1, 1, 1, 48, 6),
        (3, "UPS", "(none)", "(none)", 1, 1, 0, 0, 0),
        (3, "UPS", "UCEX", "2024-06-03", 1, 1, 1, 48, 6),
    ],
    "shipment_cycle_times": [
        ("UPS", "loading", 1, 7200, 7200, 7200),
        ("UPS", "waiting", 1, 3630, 3630, 3630),
    ],
}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    closed_shipment = {
        "shipment_status": 80,
        "assigned_carrier_code": "UPS",
        "d_facility_id": 10,
    }
    booking = {"assigned_ship_via": "UCEX", "created_dttm": datetime(2024, 6, 3, 8)}
    close_scan = {
        "tran_type": "800",
        "tran_code": "003",
        "menu_optn_name": "RF Close Trailer",
    }
    close_scan |= {"whse": "ADC", "ref_field_1": "SH1"}
    order_line = {"distribution_order_dtl_id": 1, "price": PRICE, "cntry_of_orgn": "PE"}
    component = {"item_id_dtl": 6, "quantity_dtl": 2, "unit_weight_dtl": Decimal(8)}
    return Export(tmp_path_factory.mktemp("example")).add(
        shipments=[
            {"tc_shipment_id": "SH1", "shipment_id": 1, **closed_shipment, **booking},
            {"tc_shipment_id": "SH2", "shipment_id": 2, **closed_shipment},
        ],
        dock_scans=[
            {"scan_id": hour, "mod_date_time": datetime(2024, 6, 3, hour), **close_scan}
            for hour in (10, 11)
        ],
        cartons=[CARTON],
        carton_lines=[
            {
                "lpn_detail_id": 21,
                "lpn_id": 1,
                "item_id": 5,
                "size_value": 3,
                **order_line,
            }
        ],
        item_bom=[{"bom_id": 31, "item_id_hdr": 5, "tariff": TARIFF, **component}],
        facilities=[STORE, DEPOT],
        setup_codes=[
            {"setup_id": 7, "code_type": "ROUTE", "code_id": "R7"},
            {
                "setup_id": 8,
                "code_type": "COUNTRY",
                "code_id": "PE",
                "code_value": "604",
            },
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_worked_example(spark, example, name):
    assert values(jobs()[name](spark, example)) == EXPECTED[name]
