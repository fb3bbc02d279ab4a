from loadbay.functions.times import DEFAULT_AS_OF as AS_OF
from loadbay.plans.cartons import labelling, routing
from loadbay.plans.pending import PENDING_COMMANDS
from loadbay.sources.problems import ERRORS
from tests.support.results import stored, values


def test_lookups_return_rows_for_known_and_unknown_carton_numbers(spark, export):
    international = {
        "lpn_type": 1,
        "inbound_outbound_indicator": "O",
        "ship_via": "UTST",
    }
    export.add(
        cartons=[
            {"lpn_id": n, "tc_lpn_id": c, **international} for n, c in enumerate("AB")
        ]
    )
    lookup_keys = ["A", "A", "gone"]
    ship_vias_df = routing.carton_ship_via(spark, export, numbers=lookup_keys)
    assert values(ship_vias_df, "tc_lpn_id", "ship_via") == [
        ("A", "UTST"),
        ("gone", "ERRR"),
    ]
    urls_df = labelling.carton_label_url(spark, export, numbers=lookup_keys)
    assert values(urls_df, "tc_lpn_id", "label_value") == [("A", "A"), ("gone", "0")]
    assert values(
        labelling.error_label_text(spark, export, numbers=lookup_keys), "tc_lpn_id"
    ) == ["gone"]
    labels_df = labelling.error_label_text(
        spark, export, numbers=["A"], message="Don't load"
    )
    assert ["^FDDon't load^FS" in text for text in values(labels_df, "label_text")] == [
        True
    ]


def test_unknown_ship_vias_and_ambiguous_rules_record_errors(spark, export, store):
    outbound = {"lpn_type": 1, "inbound_outbound_indicator": "O"}
    rule = {
        "code_type": "ALT_VIA",
        "code_id": "DFLT",
        "qualifier": "AV",
        "carrier_code": "UPS",
    }
    export.add(
        cartons=[
            {"lpn_id": 1, "tc_lpn_id": "A", **outbound},
            {"lpn_id": 2, "tc_lpn_id": "B", "ship_via": "ZZ99", **outbound},
        ],
        setup_codes=[
            {"setup_id": n, "code_value": v, **rule}
            for n, v in enumerate(["IUE1", "IUE2"])
        ],
    )
    ship_vias_df = routing.carton_ship_via(spark, export, store)
    assert values(ship_vias_df, "tc_lpn_id", "ship_via") == [
        ("A", "UE1D"),
        ("B", "DFLT"),
    ]
    errors = values(stored(spark, export, store, ERRORS), "subject_id", "reason")
    assert errors == [("A", "ambiguous_rule"), ("B", "unknown_via")]


def test_cancel_sweep_queues_requested_cartons_only_with_tracking_number(
    spark, export, store
):
    tracking_pairs = [("A", "T1"), ("A", "T2"), ("B", "")]
    export.add(
        cartons=[
            {"lpn_id": n, "tc_lpn_id": c, "tracking_nbr": t}
            for n, (c, t) in enumerate(tracking_pairs)
        ]
    )
    for _ in range(2):
        routing.ltl_cancel_sweep(spark, export, store, also=["A", "B"])
    queued = values(stored(spark, export, store, PENDING_COMMANDS))
    file_name = "A_202407010130"
    assert queued == [
        (file_name, "CancelShipUnit|A|0|", "ltl_cancel_sweep", file_name, "A", AS_OF)
    ]


def test_duplicate_carton_numbers_share_rank_and_part_with_custom_part_size(
    spark, export
):
    loaded = {
        "tc_company_id": 1,
        "inbound_outbound_indicator": "O",
        "lpn_facility_status": 50,
    }
    export.add(
        cartons=[
            {"lpn_id": n, "tc_lpn_id": carton_number, "tc_shipment_id": "S1", **loaded}
            for n, carton_number in enumerate("ABBCD")
        ]
    )
    parts = values(
        routing.load_part_numbers(spark, export, part_size=2), "carton_rank", "part_num"
    )
    assert parts == [(1, 1), (2, 1), (2, 1), (4, 2), (5, 3)]
