"""Schema definitions for every table in the warehouse export."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name, primary key and schema.

    `verbatim` lists string columns that skip empty-to-null conversion on read, because they are
    never empty or only compared with fixed codes. Filters on them are pushed down to Parquet.
    With `many_partitions`, rows are repartitioned by `partition_by` before a write, since otherwise
    every task would write a small file to every partition. `dated_by` instead partitions the table
    by the date of a timestamp, which must be the same for every occurrence of a key.
    `patched` lists the columns that jobs override while the rest of the row comes from the export.
    """

    name: str
    key: tuple[str, ...]
    ddl: str
    verbatim: tuple[str, ...] = ()
    partition_by: str | None = None
    many_partitions: bool = False
    dated_by: str | None = None
    patched: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @cached_property
    def patches(self) -> "Table":
        """The table that stores overrides of the `patched` columns, by primary key."""
        patch_schema = StructType(
            [self.schema[name] for name in (*self.key, *self.patched)]
        )
        return Table(f"{self.name}_patches", self.key, patch_schema.toDDL())

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast columns to this table's schema, appending any extra SQL expressions."""
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = (f"NULL AS {name}" for name in self.columns)
        return self.conform(spark.range(0).where("false").selectExpr(*null_exprs))


SHIPMENTS = Table(
    "shipments",
    ("tc_shipment_id",),
    """tc_shipment_id string, shipment_id bigint, shipment_status int,
    bill_of_lading_number string, trailer_number string, dsg_carrier_code string,
    assigned_carrier_code string, assigned_ship_via string, d_facility_id bigint,
    lane_name string, static_route_id bigint, created_dttm timestamp_ntz""",
    verbatim=("tc_shipment_id",),
)

SHIPMENT_HISTORY = Table(
    "shipment_history",
    ("tc_shipment_id",),
    """tc_shipment_id string, shipment_id bigint, shipment_status int, bol string,
    trailer_number string, carrier string, ship_via string, destination bigint,
    invoice_verified string, last_updated_dttm timestamp_ntz, business_partner_id string,
    route_alias_id string, cartons bigint, weight decimal(38,4), quantity bigint,
    nominal_qty bigint, close_date_first timestamp_ntz, close_date_last timestamp_ntz,
    invoice_date timestamp_ntz""",
    verbatim=("tc_shipment_id",),
)

CARTONS = Table(
    "cartons",
    ("lpn_id",),
    """lpn_id bigint, tc_lpn_id string, tc_parent_lpn_id string, tc_reference_lpn_id string,
    tc_shipment_id string, tc_company_id int, lpn_type int, inbound_outbound_indicator string,
    lpn_facility_status int, ship_via string, tracking_nbr string, d_facility_id bigint,
    d_facility_alias_id string, o_facility_alias_id string, order_id bigint,
    static_route_id bigint, misc_instr_code_5 string, estimated_weight decimal(13,4),
    weight decimal(13,4), shipped_dttm timestamp_ntz, last_updated_dttm timestamp_ntz,
    outpt_shipment_id string""",
    verbatim=("tc_lpn_id", "inbound_outbound_indicator"),
    patched=("tracking_nbr",),
)

CARTON_LINES = Table(
    "carton_lines",
    ("lpn_detail_id",),
    """lpn_detail_id bigint, lpn_id bigint, item_id bigint, size_value int,
    distribution_order_dtl_id bigint, price decimal(13,2), cntry_of_orgn string""",
)

DOCK_SCANS = Table(
    "dock_scans",
    ("scan_id",),
    """scan_id bigint, tran_type string, tran_code string, menu_optn_name string,
    ref_field_1 string, whse string, mod_date_time timestamp_ntz""",
    verbatim=("tran_type", "tran_code", "menu_optn_name", "whse"),
)

ASN_MESSAGES = Table(
    "asn_messages",
    ("message_id",),
    """message_id bigint, msg_type string, reference_id string, result_code int,
    is_msg_stored int, created_dttm timestamp_ntz, xml_body string""",
    verbatim=("msg_type", "xml_body"),
)

LABEL_DOCS = Table(
    "label_docs",
    ("doc_id",),
    """doc_id bigint, object_id string, ship_via string, doc_type string, doc_url string,
    print_count int, stat_code int, created_dttm timestamp_ntz, last_updated_dttm timestamp_ntz""",
    verbatim=("doc_type",),
    patched=("ship_via", "doc_url", "last_updated_dttm"),
)

COMMAND_FEED = Table(
    "command_feed",
    ("feed_id",),
    """feed_id bigint, channel string, source_name string, received_dttm timestamp_ntz,
    payload string""",
    verbatim=("channel", "payload"),
)

CARRIER_MESSAGES = Table(
    "carrier_messages",
    ("req_resp_id",),
    """req_resp_id bigint, message_context string, msg_group_id bigint, session_id bigint,
    msg_type string, message string, created_dttm timestamp_ntz""",
    verbatim=("message_context", "msg_type"),
)

LABEL_RESPONSES = Table(
    "label_responses",
    ("req_resp_id",),
    "req_resp_id bigint, message string, created_dttm timestamp_ntz",
)

FACILITIES = Table(
    "facilities",
    ("facility_alias_id",),
    """facility_alias_id string, facility_id bigint, facility_name string,
    facility_type_bits int, is_operational int, address_1 string, address_2 string,
    address_3 string, city string, state_prov string, postal_code string, country_code string,
    contact_first_name string, contact_surname string,
    store_record struct<facility_name: string, ship_contact: string, address_1: string,
        address_2: string, address_3: string, city: string, state_prov: string,
        postal_code: string, country_code: string>,
    intl_params array<struct<ship_via: string, shippoint_id: string, return_store: string>>""",
    verbatim=("facility_alias_id",),
)

ITEM_BOM = Table(
    "item_bom",
    ("bom_id",),
    """bom_id bigint, item_id_hdr bigint, item_id_dtl bigint, quantity_dtl int,
    unit_weight_dtl decimal(13,4),
    tariff struct<commodity_code: string, item_name: string, description: string,
        hts_description: string, primary_conv: decimal(12,6), primary_uom: string,
        secondary_conv: decimal(12,6), secondary_uom: string>""",
)

SETUP_CODES = Table(
    "setup_codes",
    ("setup_id",),
    """setup_id bigint, code_type string, code_id string, qualifier string, carrier_code string,
    code_value string""",
    verbatim=("code_type",),
)

EXPORT_TABLES = {
    table.name: table
    for table in (
        SHIPMENTS,
        SHIPMENT_HISTORY,
        CARTONS,
        CARTON_LINES,
        DOCK_SCANS,
        ASN_MESSAGES,
        LABEL_DOCS,
        COMMAND_FEED,
        CARRIER_MESSAGES,
        LABEL_RESPONSES,
        FACILITIES,
        ITEM_BOM,
        SETUP_CODES,
    )
}
