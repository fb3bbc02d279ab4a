"""Builders for synthetic command feed, carrier message and setup code rows."""

from loadbay.functions.times import DEFAULT_AS_OF as AS_OF

OUTBOUND = {"lpn_type": 1, "inbound_outbound_indicator": "O"}


def commands(*lines):
    return [
        {"feed_id": n, "channel": "LINE", "received_dttm": AS_OF, "payload": line}
        for n, line in enumerate(lines, 1)
    ]


def message(message_id, context, body=None, kind="RESPONSE", **overrides):
    base_fields = {
        "req_resp_id": message_id,
        "message_context": context,
        "msg_type": kind,
    }
    return {**base_fields, "message": body, "created_dttm": AS_OF, **overrides}


def make_save_flag_rows(*flags):
    return [
        {
            "setup_id": n,
            "code_type": "MSG_SAVE",
            "code_id": context,
            "qualifier": kind,
            "code_value": flag,
        }
        for n, (context, kind, flag) in enumerate(flags)
    ]
