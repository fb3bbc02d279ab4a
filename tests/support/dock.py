"""A small synthetic dock dataset and matching carrier responses for tests."""

from datetime import timedelta

from loadbay import codes
from loadbay.functions.times import DEFAULT_AS_OF as AS_OF
from tests.support import documents as doc
from tests.support.feeds import OUTBOUND, message, make_save_flag_rows

# Cartons A and B are packed and ship by parcel; carton U is pending a ship-via upgrade.
DOCK = {
    "cartons": [
        {"lpn_id": n, "tc_lpn_id": carton_number, "ship_via": ship_via, **OUTBOUND}
        for n, (carton_number, ship_via) in enumerate(
            [("A", "UEGD"), ("B", "UEGD"), ("U", "UGRD")]
        )
    ],
    "carton_lines": [
        {"lpn_detail_id": n, "lpn_id": n, "size_value": 1} for n in range(3)
    ],
    "setup_codes": [
        *make_save_flag_rows((codes.CREATE_CONTEXT, "REQUEST", "Y")),
        {"setup_id": 8, "code_type": "VIA", "code_id": "UEGD", "carrier_code": "UPS"},
        {"setup_id": 9, "code_type": "VIA", "code_id": "UGRD", "carrier_code": "UPS"},
    ],
}


def minutes_later(minutes):
    return AS_OF + timedelta(minutes=minutes)


def make_create_response(message_id, carton, minute):
    xml = doc.response(
        "CreateShipUnits", doc.created_unit(carton, "T1", f"http://l/{carton}")
    )
    return message(
        message_id, codes.CREATE_CONTEXT, xml, created_dttm=minutes_later(minute)
    )


def make_cancel_response(message_id, carton, refused=False):
    error = doc.tag("SHIP_UNIT_RESULT_ROW", doc.tag("ERROR", CartonNumber=carton))
    xml = doc.response(
        "CancelShipUnits", error if refused else doc.cancelled_unit(carton)
    )
    return message(message_id, codes.CANCEL_CONTEXT, xml, created_dttm=minutes_later(1))
