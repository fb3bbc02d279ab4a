"""XML builders for synthetic advance ship notices (ASNs) and carrier responses."""

RESULT_DOCUMENTS = {
    "CreateShipUnits": "CREATE_SHIP_UNIT_DOC",
    "CancelShipUnits": "SHIP_UNIT_RESULT_DOC",
    "LoadShipUnits": "LOAD_SHIP_UNITS_DOC",
    "ManifestTrailer": "MANIFEST_RESULTS_DOC",
}


def tag(name: str, *children, **fields) -> str:
    """Build an XML element with one child per non-None field, followed by `children`."""
    fields_xml = "".join(
        f"<{key}>{text}</{key}>" for key, text in fields.items() if text is not None
    )
    return f"<{name}>{fields_xml}{''.join(children)}</{name}>"


def notice(*asns: str) -> str:
    return tag("tXML", tag("Header", Source="DOCK"), tag("Message", *asns))


def carton_asn(shipment_id, cartons: list[tuple]) -> str:
    """Build a carton-level ASN from (carton number, line quantities) tuples."""

    def build_detail(quantity):
        return tag(
            "LPNDetail",
            tag("LPNDetailQuantity", ShippedAsnQuantity=quantity),
            ItemName="K1",
        )

    lpns = (
        tag("LPN", *map(build_detail, quantities), LPNID=carton_number)
        for carton_number, quantities in cartons
    )
    return tag("ASN", *lpns, ShipmentID=shipment_id)


def order_asn(shipment_id, quantities: list) -> str:
    lines = (
        tag("ASNDetail", tag("Quantity", ShippedQty=q), PurchaseOrderID="P1")
        for q in quantities
    )
    return tag("ASN", *lines, ShipmentID=shipment_id)


def response(operation: str, *children: str, **fields) -> str:
    result = tag(
        f"{operation}Result", tag(RESULT_DOCUMENTS[operation], *children, **fields)
    )
    body = (
        f'<{operation}Response xmlns="urn:test:carrier">{result}</{operation}Response>'
    )
    return f'<s:Envelope xmlns:s="urn:test:soap"><s:Body>{body}</s:Body></s:Envelope>'


def created_unit(carton_number, tracking_number=None, url=None, ship_via="UEGD") -> str:
    label = tag("LABEL", LabelURL=url)
    info = tag(
        "SHIP_UNIT_SHIP_INFO",
        label,
        CartonNumber=carton_number,
        ShipVia=ship_via,
        TrackingNumber=tracking_number,
    )
    return tag("SHIP_UNIT_SHIP_INFO_ROW", info)


def cancelled_unit(carton_number) -> str:
    return tag("SHIP_UNIT_RESULT_ROW", CartonNumber=carton_number)
