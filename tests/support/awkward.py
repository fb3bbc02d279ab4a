"""Generate a small, low-cardinality export with duplicate keys, timestamp ties and boundary values.

All data is synthetic, including the deliberately malformed XML and command lines.
"""

from datetime import timedelta
from decimal import Decimal
from random import Random
from xml.sax.saxutils import escape

from loadbay import codes
from loadbay.functions.times import DEFAULT_AS_OF
from tests.support import documents as doc

SHIPMENTS = [f"SH{n:08d}" for n in range(140)] + [
    "S<&>1",
    "SH12",
    "SHX0000001",
    "ERROR",
]
SKEWED_SHIPMENT = SHIPMENTS[0]
CARTON_NUMBERS = [str(7000000000 + n) for n in range(420)] + [
    "12",
    "A&B'1",
    " 77",
    "é9😀",
    "�1",
    "0",
]
STORES = [
    "0101",
    "0102",
    " 417",
    "12.5",
    "1e03",
    "120d",
    "X<1>",
    "10001",
    "0103",
    "0104",
]
SHIP_VIAS = [
    "IUE1",
    "IUWG",
    "UE2D",
    "UEGD",
    "UTST",
    "UCEX",
    "LTE1",
    "FAGD",
    "ZZ99",
    "iue1",
    "UTST ",
]
EDGE_CASE_TEXT = ["O'Neil & <Sons>", 'Café "Nord"', "Plain", " padded "]

_BOUNDARY_OFFSETS = [timedelta(hours=hours) for hours in (0, 2, 4, 24, 72, 288)]
_DOCK_TIME = DEFAULT_AS_OF - timedelta(hours=3)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    cartons = _generate_cartons(rng)
    lines = _generate_carton_lines(rng, cartons)
    loads = _group_loaded_cartons(cartons, lines)
    return {
        "shipments": _generate_shipments(rng),
        "shipment_history": _generate_shipment_history(rng, loads),
        "cartons": cartons,
        "carton_lines": lines,
        "dock_scans": rng.as_log("scan_id", _generate_dock_scans(rng)),
        "asn_messages": rng.as_log("message_id", _generate_asn_messages(rng, loads)),
        "label_docs": rng.numbered("doc_id", _generate_documents(rng)),
        "command_feed": rng.as_log("feed_id", _generate_command_feed(rng)),
        "carrier_messages": rng.as_log("req_resp_id", _generate_carrier_messages(rng)),
        "facilities": _generate_facilities(rng),
        "item_bom": rng.numbered("bom_id", _generate_bom(rng)),
        "setup_codes": rng.numbered("setup_id", _generate_setup_rows(rng)),
        "label_responses": rng.as_log("req_resp_id", _generate_label_responses(rng)),
    }


class _RandomDataGenerator(Random):
    def one(self, *choices):
        return self.choice(choices)

    def loose(self, *choices):
        """Return a random choice, or occasionally None or (for strings) an empty string."""
        if self.random() < 0.08:
            return self.one(None, "") if isinstance(choices[0], str) else None
        return self.choice(choices)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def shipment(self) -> str:
        return self.one(SKEWED_SHIPMENT, self.choice(SHIPMENTS), self.choice(SHIPMENTS))

    def number(self) -> str:
        return self.one(
            self.choice(CARTON_NUMBERS[:6]),
            self.choice(CARTON_NUMBERS),
            self.choice(CARTON_NUMBERS),
        )

    def boundary_time(self):
        return (
            DEFAULT_AS_OF
            - self.choice(_BOUNDARY_OFFSETS)
            + timedelta(microseconds=self.one(-1, 0, 1))
        )

    def dock_time(self):
        jitter = timedelta(microseconds=self.one(0, 0, 0, 1, 1500, 30_000_999))
        return _DOCK_TIME + timedelta(minutes=self.randrange(40)) + jitter

    def numbered(self, key: str, rows: list[dict]) -> list[dict]:
        ids = self.sample(range(1, len(rows) + 1), len(rows))
        return [{key: row_id, **row} for row_id, row in zip(ids, rows)]

    def as_log(self, key: str, rows: list[dict]) -> list[dict]:
        rows = self.numbered(key, rows)
        rows += self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def roughened(self, xml: str) -> str | None:
        """Fuzz the XML, returning it unchanged, serialized differently or corrupted."""
        return self.one(
            *[xml] * 24,
            '<?xml version="1.0" encoding="UTF-16"?>\n' + xml.replace("><", ">\n  <"),
            xml.replace("</", " \t</"),
            xml.replace("</", "<!-- <ASN/> --></"),
            xml.replace(">SH", "><![CDATA[S]]>&#72;").replace(">70", ">&#x37;0"),
            xml.replace("<ASN>", '<ASN a="1">').replace(
                "<CartonNumber>", '<CartonNumber a="1">'
            ),
            xml.replace(
                "</ShipmentID>", "</ShipmentID><ShipmentID>second</ShipmentID>"
            ),
            xml.replace("ShipmentID", "shipmentid").replace(
                "CartonNumber", "cartonnumber"
            ),
            xml.replace("tXML", "other").replace("Envelope", "Letter"),
            xml + "<!-- NO ERRORS -->",
            self.one(xml[:-3], xml + "junk", xml + xml, xml.replace("><", ">&<", 1)),
            self.one(None, "", "Service resting"),
        )


def _generate_shipments(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "tc_shipment_id": shipment,
            "shipment_id": n,
            "shipment_status": rng.loose(20, 60, 120, *[80] * 7),
            "bill_of_lading_number": rng.loose("B1", "B2"),
            "trailer_number": rng.loose("T1"),
            "dsg_carrier_code": rng.one("ITGL", "ITGL", "A&B", None, ""),
            "assigned_carrier_code": rng.loose("UPS", "ITGL"),
            "assigned_ship_via": rng.loose(*SHIP_VIAS[:4], *SHIP_VIAS),
            "d_facility_id": rng.loose(1, 2, 3),
            "lane_name": rng.loose("P1", "P2", "lane"),
            "static_route_id": rng.loose(*range(1, 120)),
            "created_dttm": rng.loose(
                _DOCK_TIME, rng.dock_time(), _DOCK_TIME - timedelta(days=1)
            ),
        }
        for n, shipment in enumerate(SHIPMENTS)
        if n % 14 != 13
    ]


def _generate_cartons(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "tc_lpn_id": rng.one(*CARTON_NUMBERS, *[CARTON_NUMBERS[0]] * 40),
            "tc_parent_lpn_id": rng.one(
                None, "", "gone", *(rng.number() for _ in range(9))
            ),
            "tc_reference_lpn_id": rng.loose("abc", "abcd", "CASE<12"),
            "tc_shipment_id": rng.loose(rng.shipment()),
            "tc_company_id": rng.loose(*[1] * 9, 2),
            "lpn_type": rng.loose(*[1] * 12, 2),
            "inbound_outbound_indicator": rng.loose(*"O" * 20, "I", "o"),
            "lpn_facility_status": rng.loose(10, 20, 20, 30, 50, 51, 52, 99, *[90] * 9),
            "ship_via": rng.loose(*SHIP_VIAS),
            "tracking_nbr": rng.one(
                None, "", "0", f"T{rng.randrange(600)}", rng.number()
            ),
            "d_facility_id": rng.loose(1, 2, 3, 4, 99),
            "d_facility_alias_id": rng.loose(*STORES, "9999"),
            "o_facility_alias_id": rng.loose("ADC", "A&C"),
            "order_id": rng.loose(5, 12345678901),
            "static_route_id": rng.loose(*range(1, 120)),
            "misc_instr_code_5": rng.loose("GE", "GW", "AV", "DF", "ge"),
            "estimated_weight": rng.loose(
                Decimal("0"), Decimal("0.5"), Decimal("12.3456")
            ),
            "weight": rng.loose(
                Decimal("0"), Decimal("0.0001"), Decimal("999999999.9999")
            ),
            "shipped_dttm": rng.loose(
                rng.dock_time(), DEFAULT_AS_OF - timedelta(hours=2)
            ),
            "last_updated_dttm": rng.loose(rng.boundary_time()),
            "outpt_shipment_id": rng.one(None, None, None, "", rng.shipment()),
        }
        for _ in range(1100)
    ]
    return rng.numbered("lpn_id", rows)


def _generate_carton_lines(
    rng: _RandomDataGenerator, cartons: list[dict]
) -> list[dict]:
    intl_filter = {"lpn_type": 1, "inbound_outbound_indicator": "O", "ship_via": "UTST"}
    skewed_lpn_id = next(
        c["lpn_id"] for c in cartons if intl_filter.items() <= c.items()
    )
    rows = [
        {
            "lpn_id": rng.one(
                skewed_lpn_id, *(rng.randrange(len(cartons) + 30) for _ in range(3))
            ),
            "item_id": rng.loose(*range(1, 22)),
            "size_value": rng.loose(-1, 0, 1, 2, 3, 48),
            "distribution_order_dtl_id": rng.loose(1),
            "price": rng.loose(Decimal("0"), Decimal("0.05"), Decimal("19.99")),
            "cntry_of_orgn": rng.loose("CN", "VN", "XX"),
        }
        for _ in range(2000)
    ]
    return rng.numbered("lpn_detail_id", rows)


def _group_loaded_cartons(
    cartons: list[dict], lines: list[dict]
) -> dict[str, list[tuple]]:
    """Map each shipment to the carton numbers and line quantities of its loaded cartons."""
    quantities = {}
    for line in lines:
        quantities.setdefault(line["lpn_id"], []).append(line["size_value"] or 0)
    loads = {shipment: [] for shipment in SHIPMENTS}
    for c in cartons:
        is_loaded = c["inbound_outbound_indicator"] == "O" and c[
            "lpn_facility_status"
        ] in (50, 90)
        if is_loaded and c["tc_shipment_id"] and c["lpn_id"] in quantities:
            loads[c["tc_shipment_id"]].append(
                (escape(c["tc_lpn_id"]), quantities[c["lpn_id"]])
            )
    return loads


def _generate_shipment_history(
    rng: _RandomDataGenerator, loads: dict[str, list[tuple]]
) -> list[dict]:
    return [
        {
            "tc_shipment_id": shipment,
            "shipment_id": 1000 + n,
            "shipment_status": (
                81 if n == 0 else rng.loose(20, 60, 60, 80, *range(80, 86), 85, 120)
            ),
            "bol": rng.loose("B0", "B0", "B1"),
            "trailer_number": rng.loose("T0"),
            "carrier": rng.loose("ITGL", "OLD"),
            "ship_via": rng.loose(*SHIP_VIAS[:4], *SHIP_VIAS),
            "destination": rng.loose(3, 4, 5),
            "invoice_verified": rng.one(*"NKLOY"),
            "last_updated_dttm": rng.boundary_time(),
            "business_partner_id": rng.loose("old"),
            "route_alias_id": rng.loose("old"),
            "cartons": rng.loose(*[len(load)] * 3, 77),
            "weight": rng.loose(Decimal("1.5")),
            "quantity": rng.loose(4),
            "nominal_qty": rng.loose(
                *[sum(sum(quantities) for _, quantities in load)] * 5, 0
            ),
            "close_date_first": rng.one(None, rng.dock_time()),
            "close_date_last": rng.one(None, rng.dock_time()),
            "invoice_date": _DOCK_TIME if n == 0 else rng.loose(rng.boundary_time()),
        }
        for n, (shipment, load) in enumerate(loads.items())
        if n % 9 != 8
    ]


def _generate_dock_scans(rng: _RandomDataGenerator) -> list[dict]:
    scan_types = [("001", "RF Load Trailer"), ("003", "RF Close Trailer")] * 4
    scan_types.append(("003", "RF Load Trailer"))
    return [
        {
            "tran_type": rng.loose(*["800"] * 9, "500"),
            "tran_code": code,
            "menu_optn_name": rng.loose(name),
            "ref_field_1": rng.loose(
                *[rng.shipment()] * 60, " 12 ", "1e3", ".5", "3.", " ", "1\n"
            ),
            "whse": rng.loose(*["ADC"] * 9, "XDC"),
            "mod_date_time": rng.loose(rng.dock_time()),
        }
        for code, name in rng.choices(scan_types, k=900)
    ]


def _generate_asn_messages(
    rng: _RandomDataGenerator, loads: dict[str, list[tuple]]
) -> list[dict]:
    def make_quantity():
        return rng.one(*range(9), "-2", None, "", " 07 ", "1.5", "123456", "٣")

    def make_carton():
        return rng.loose(escape(rng.number())), rng.some(make_quantity, 2)

    notices = []
    for shipment, load in loads.items():
        escaped_id = escape(shipment)
        units = [sum(quantities) for _, quantities in load]
        notices.append(
            (shipment, codes.CARTON_NOTICE, [doc.carton_asn(escaped_id, load)])
        )
        notices.append(
            (shipment, codes.ORDER_NOTICE, [doc.order_asn(escaped_id, units)])
        )
    for _ in range(80):
        shipment = rng.one(SKEWED_SHIPMENT, SKEWED_SHIPMENT, rng.shipment())
        shipment_ids = rng.some(
            lambda: rng.loose(SKEWED_SHIPMENT, SKEWED_SHIPMENT, "other"), 2
        )
        carton_asns = [
            doc.carton_asn(shipment_id, rng.some(make_carton, 2))
            for shipment_id in shipment_ids
        ]
        order_asns = [
            doc.order_asn(shipment_id, rng.some(make_quantity, 2))
            for shipment_id in shipment_ids
        ]
        notices += [
            (shipment, codes.CARTON_NOTICE, carton_asns),
            (shipment, codes.ORDER_NOTICE, order_asns),
        ]
    notices += rng.choices(notices, k=60)
    return [
        {
            "msg_type": rng.one(
                *[msg_type] * 30, codes.ORDER_NOTICE, "ShipConfirm", "", None
            ),
            "reference_id": rng.one(*[shipment] * 4, None, ""),
            "result_code": rng.loose(25, 25, 25, 10),
            "is_msg_stored": rng.loose(1, 1, 1, 0),
            "created_dttm": rng.loose(
                DEFAULT_AS_OF, DEFAULT_AS_OF, rng.boundary_time()
            ),
            "xml_body": rng.roughened(doc.notice(*asns)),
        }
        for shipment, msg_type, asns in notices
    ]


def _generate_documents(rng: _RandomDataGenerator) -> list[dict]:
    objects = [("1", rng.number()) for _ in range(350)]
    objects += [("3", rng.shipment()) for _ in range(30)]
    return [
        {
            "object_id": rng.loose(object_id),
            "ship_via": rng.loose("UEGD"),
            "doc_type": rng.loose(*[doc_type] * 9, "2"),
            "doc_url": rng.loose(
                f"http://labels.test/{n}", f"http://labels.test/{n}", "0", "none"
            ),
            "print_count": rng.loose(1, 3),
            "stat_code": rng.loose(0, 2, 98, 99),
            "created_dttm": rng.dock_time(),
            "last_updated_dttm": rng.dock_time(),
        }
        for n, (doc_type, object_id) in enumerate(objects)
    ]


def _generate_command_feed(rng: _RandomDataGenerator) -> list[dict]:
    def make_command_line():
        command_type = rng.one(
            *codes.COMMAND_TYPES, *[codes.PRINT] * 9, codes.CREATE, "printer", "Other"
        )
        value = (
            rng.shipment() if command_type in codes.SHIPMENT_COMMANDS else rng.number()
        )
        if command_type == codes.CREATE and rng.random() < 0.5:
            value = ",".join(
                [value, *rng.some(lambda: rng.one(rng.number(), value, ""), 5), ""]
            )
        value = rng.one(*[value] * 20, value[:-1], "9" * 19, "no<such>")
        command = f"{command_type}|{value}|{rng.one('Q1', 'Q1', 'Q2', 'Q3', 'a/b é', 'Q' * 300)}|"
        delay = timedelta(minutes=rng.one(0, 0, 0, rng.randrange(400)))
        timestamp = f"{rng.dock_time() + delay:%Y%m%d_%H%M}"
        return rng.one(
            *[f"{timestamp} : {command}"] * 20,
            f"{timestamp} : |{command.replace('|', '||')}more : text",
            f"{timestamp} : {command[:-1]}" + rng.one("\r\nx|", "\n", "\x03|noise|"),
            f"{rng.one('', '20240631_1200', '20240630_2400', ' ' + timestamp, timestamp[1:])} : {command}",
            f"20240310_0230 : {command}",
            command,
            rng.one(
                None,
                "",
                " : ",
                f"{timestamp} : {command_type}|{value}||",
                f"{timestamp} : {command_type}|\n{value}|Q|",
            ),
        )

    def make_spool_file():
        header = rng.one(
            "^FX|PPK_Label_2x4|%s|^FS", " ^FX PPK_Label_2x4\t%s", "|PPK_Label_2x4|%s|"
        )
        header = rng.one(
            *[header] * 4, "\n" + header, header.lower(), "^FX|PPK_Label_2x4|\r%s"
        )
        return rng.loose(header % rng.number() + "\n^XA^FD<é>^XZ")

    payloads = [("LINE", make_command_line()) for _ in range(1300)]
    payloads += [("SPOOL", make_spool_file()) for _ in range(60)]
    return [
        {
            "channel": channel,
            "source_name": rng.loose("Q1", "../Q2"),
            "received_dttm": rng.dock_time(),
            "payload": payload,
        }
        for channel, payload in payloads
    ]


def _generate_carrier_messages(rng: _RandomDataGenerator) -> list[dict]:
    def make_carton_number():
        return rng.loose(escape(rng.number()))

    def make_trailer_number():
        return rng.loose(escape(rng.shipment()))

    def make_count():
        return rng.loose("0", "1", "2", "003", "547", "x", "1234567890")

    def make_error():
        return doc.tag(
            "ERROR",
            Number=make_count(),
            Description="a &lt; b",
            CartonNumber=make_carton_number(),
            TrailerNumber=make_trailer_number(),
        )

    def make_unit():
        url = rng.loose(
            *[f"http://labels.test/?n={rng.randrange(999)}&amp;f=z"] * 5, "later"
        )
        success_xml = doc.created_unit(
            make_carton_number(),
            rng.loose("0", "N1", "N2"),
            url,
            rng.loose("UEGD", "UE1D"),
        )
        return rng.one(
            *[success_xml] * 9,
            doc.tag("SHIP_UNIT_SHIP_INFO_ROW", rng.one(make_error(), "")),
        )

    def make_create_response():
        return codes.CREATE_CONTEXT, doc.response(
            "CreateShipUnits", make_unit(), *rng.some(make_unit, 2)
        )

    def make_cancel_response():
        row = rng.one(
            *[doc.cancelled_unit(make_carton_number())] * 3,
            doc.tag("SHIP_UNIT_RESULT_ROW", make_error()),
        )
        return codes.CANCEL_CONTEXT, doc.response(
            "CancelShipUnits", row, doc.cancelled_unit("second")
        )

    def make_load_response():
        info = doc.tag(
            "TRAILER_INFO",
            TrailerNumber=make_trailer_number(),
            TotalUnitCount=make_count(),
        )
        context = rng.one(codes.LOAD_CONTEXT, codes.MANIFEST_CONTEXT)
        return context, doc.response("LoadShipUnits", rng.one(info, info, make_error()))

    def make_manifest_response():
        reports = rng.some(
            lambda: doc.tag("REPORT", Type="T", ReportURL=rng.loose("http://r")), 2
        )
        success_xml = doc.response(
            "ManifestTrailer",
            *reports,
            TrailerNumber=make_trailer_number(),
            TotalErrorCount=make_count(),
            TotalShipUnitCount=make_count(),
            TotalWeight=rng.loose("4", "12.5", "heavy"),
        )
        return codes.MANIFEST_CONTEXT, rng.one(
            success_xml, success_xml, doc.response("ManifestTrailer", make_error())
        )

    return [
        {
            "message_context": context,
            "msg_group_id": rng.one(None, rng.randrange(5000)),
            "session_id": rng.loose(1, 1, 2, 3, rng.randrange(3000)),
            "msg_type": rng.one(*["RESPONSE"] * 20, *["REQUEST"] * 9, "NOTE"),
            "message": rng.roughened(xml),
            "created_dttm": rng.dock_time()
            - timedelta(days=rng.one(*[0] * 12, 1, 6, 7)),
        }
        for context, xml in (
            rng.one(
                make_create_response,
                make_create_response,
                make_cancel_response,
                make_load_response,
                make_manifest_response,
            )()
            for _ in range(1300)
        )
    ]


def _generate_label_responses(rng: _RandomDataGenerator) -> list[dict]:
    create_messages = [
        m
        for m in _generate_carrier_messages(rng)
        if m["message_context"] == codes.CREATE_CONTEXT
    ]
    return [
        {"message": m["message"], "created_dttm": m["created_dttm"]}
        for m in create_messages[:120]
    ]


def _generate_facilities(rng: _RandomDataGenerator) -> list[dict]:
    def make_address(choose):
        text_columns = (
            "facility_name",
            "address_1",
            "address_2",
            "address_3",
            "city",
            "state_prov",
        )
        return {
            **{name: choose(*EDGE_CASE_TEXT) for name in text_columns},
            "postal_code": choose("10001-1234", "K1A", "94105"),
            "country_code": choose("US", "US", "CA", "us"),
        }

    def choose_nullable(*choices):
        return rng.one(None, "", *choices)

    def make_intl_params():
        return {
            "ship_via": rng.loose("UTST", "UCEX"),
            "shippoint_id": choose_nullable("P&1", "P2"),
            "return_store": choose_nullable("9999", *STORES[:3]),
        }

    return [
        {
            "facility_alias_id": alias,
            "facility_id": 1 + n % 4,
            "facility_type_bits": rng.loose(*[64] * 9, 8),
            "is_operational": rng.loose(*[1] * 9, 0),
            "contact_first_name": choose_nullable("Ann"),
            "contact_surname": choose_nullable("O'Hara"),
            "store_record": rng.loose(
                {
                    **make_address(choose_nullable),
                    "ship_contact": choose_nullable("Desk & Co"),
                }
            ),
            "intl_params": rng.loose(rng.some(make_intl_params, 4)),
            **make_address(choose_nullable),
        }
        for n, alias in enumerate(STORES)
    ]


def _generate_bom(rng: _RandomDataGenerator) -> list[dict]:
    def make_tariff():
        text_columns = ("commodity_code", "item_name", "description", "hts_description")
        return {
            **{name: rng.loose(*EDGE_CASE_TEXT) for name in text_columns},
            "primary_conv": rng.loose(Decimal("0.083333"), Decimal("1")),
            "primary_uom": rng.loose("DOZ"),
            "secondary_conv": rng.one(None, Decimal("0.333334")),
            "secondary_uom": rng.one(None, "", "KG"),
        }

    single_item_edges = [(item, item) for item in range(1, 9)]
    pack_edges = [
        (item, rng.randrange(item - 4, item)) for item in range(8, 16) for _ in range(3)
    ]
    cyclic_and_dangling_edges = [
        (16, 17),
        (17, 16),
        (17, 2),
        (18, 16),
        (18, 1),
        (19, 500),
    ]
    return [
        {
            "item_id_hdr": item,
            "item_id_dtl": component,
            "quantity_dtl": rng.loose(1, 2, 3),
            "unit_weight_dtl": rng.loose(Decimal("0.0001"), Decimal("5116.2053")),
            "tariff": rng.loose(make_tariff()),
        }
        for item, component in single_item_edges
        + pack_edges
        + cyclic_and_dangling_edges
    ]


def _generate_setup_rows(rng: _RandomDataGenerator) -> list[dict]:
    def make_rows(
        count, code_type, ids, qualifiers=(None,), carriers=(None,), values=(None,)
    ):
        return [
            {
                "code_type": code_type,
                "code_id": rng.loose(*ids),
                "qualifier": rng.loose(*qualifiers),
                "carrier_code": rng.loose(*carriers),
                "code_value": rng.loose(*values),
            }
            for _ in range(count)
        ]

    sites = ("AV", "AV", "GE", "GW")
    carriers = ("UPS", "UPS", "UPS", "FDX")
    target_ship_vias = ("IUE1", "IUAG", "UE2D", "UWGD", "UGRD", "INTL", "CLSD")
    contexts = (codes.CREATE_CONTEXT, codes.CANCEL_CONTEXT, codes.MANIFEST_CONTEXT)
    return [
        *make_rows(12, "VIA", SHIP_VIAS, carriers=("UPS", "FDX", "ITGL")),
        *make_rows(
            36,
            "ALT_VIA",
            [*SHIP_VIAS, "DFLT", "DFLT"],
            sites,
            carriers,
            target_ship_vias,
        ),
        *make_rows(14, "STORE_VIA", STORES, sites, carriers, target_ship_vias),
        *make_rows(50, "ROUTE", ("R1", "R2", "R&3", "R4")),
        *make_rows(6, "ROUTE_PARTNER", ("R1", "R2", "R&3"), values=("P8", "P9")),
        *make_rows(3, "PARTNER", ("P1",)),
        *make_rows(4, "COUNTRY", ("CN", "VN"), values=("156", "704")),
        *make_rows(
            5, "537", [*STORES, "0999"], ("S", "S", "X"), values=("Store 1", "store 1")
        ),
        *make_rows(2, "COUNTER", STORES),
        *make_rows(2, "WSP", ("WSP",), values=("YNNY  40NY", "YNNY0003")),
        *make_rows(
            9,
            "MSG_SAVE",
            contexts,
            ("REQUEST", "RESPONSE"),
            values=("Y", "Y", "N", "y"),
        ),
    ]
