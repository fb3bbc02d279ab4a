"""Customs line items and declarations for international cartons."""

from pyspark.sql import DataFrame

from loadbay.functions import xml_writer as xml
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import join_dimension, skew_join
from loadbay.operators.ordering import with_rank
from loadbay.operators.setup import get_code_rows

POUNDS_PER_OUNCE = "0.0625BD"

# Fixed header fields included in every declaration.
DECLARATION_TERMS = {
    "CO_GenerationType": "HOST",
    "CI_GenerationType": "HOST",
    "CI_ReasonForExport": "Sale",
    "CI_TermsOfSale": "FOB",
    "CurrencyCode": "USD",
    "SED_GenerationType": "SHIPPING SYSTEM AES",
    "SED_PartiesToTransaction": "Y",
}

# Maps each child element of a declaration's ITEM to its source column.
ITEM_ELEMENTS = {
    "ExportClassID": "commodity_code",
    "MasterItemID": "item_name",
    "ItemDescription": "description",
    "CI_LineNumber": "line_number",
    "CI_OriginISOCountryNumber": "origin_number",
    "CI_Quantity": "primary_qty",
    "CI_QuantityUM": "primary_uom",
    "CI_Weight": "weight_lb",
    "CI_UnitPrice": "unit_price",
    "TotalAmount": "total_amount",
    "SED_ScheduleBDescription": "hts_description",
    "SED_ScheduleBQty": "size_value",
    "SED_ScheduleBUM": "primary_uom",
    "SED_ScheduleBSecondaryQty": "secondary_qty",
    "SED_ScheduleBSecondaryUM": "secondary_uom",
    "SED_Weight": "weight_lb",
}


def get_dutiable_items(
    cartons: DataFrame, lines: DataFrame, bom: DataFrame, setup: DataFrame
) -> DataFrame:
    """Return one numbered row per order line in `cartons` and component with a tariff record."""
    order_lines = skew_join(
        lines.where("distribution_order_dtl_id IS NOT NULL"),
        cartons.select("lpn_id"),
        ["lpn_id"],
        ["lpn_detail_id"],
        "left_semi",
        keyed_like=lines,
    )
    dutiable_bom = bom.where("tariff IS NOT NULL")
    components = dutiable_bom.selectExpr(
        "item_id_hdr AS item_id", "item_id_dtl", "bom_id"
    )
    sort_keys = ["item_id_dtl", "lpn_detail_id", "bom_id"]
    # Rank by id first and join the long tariff text afterwards to keep it out of the sort.
    items = join_dimension(
        order_lines, components, "item_id", "inner", ["lpn_detail_id"]
    )
    items = with_rank(
        items, "line_number", ["lpn_id"], sort_keys, sort_keys, keyed_like=lines
    )
    items = join_dimension(
        items, dutiable_bom.drop("item_id_dtl"), "bom_id", "inner", sort_keys
    )
    country_codes = get_code_rows(setup, "COUNTRY").selectExpr(
        "code_id AS cntry_of_orgn", "code_value AS origin_number"
    )
    # At any higher precision, Spark would round off the product's eighth decimal place.
    component_qty = "CAST(CAST(size_value AS BIGINT) * quantity_dtl AS DECIMAL(19, 0))"
    secondary_factor = "coalesce(tariff.secondary_conv, tariff.primary_conv)"
    return join_dimension(items, country_codes, "cntry_of_orgn").selectExpr(
        "lpn_detail_id",
        "bom_id",
        "lpn_id",
        "CAST(line_number AS INT) AS line_number",
        "tariff.commodity_code",
        "tariff.item_name",
        "origin_number",
        "CAST(ceil(size_value * tariff.primary_conv) AS BIGINT) AS primary_qty",
        "tariff.primary_uom",
        f"CAST(ceil(size_value * {secondary_factor}) AS BIGINT) AS secondary_qty",
        "coalesce(tariff.secondary_uom, tariff.primary_uom) AS secondary_uom",
        f"CAST({component_qty} * unit_weight_dtl * {POUNDS_PER_OUNCE} AS DECIMAL(38, 8)) AS weight_lb",
        "price AS unit_price",
        "CAST(price * size_value AS DECIMAL(38, 2)) AS total_amount",
        "tariff.description",
        "tariff.hts_description",
        "size_value",
    )


def build_declarations(
    cartons: DataFrame, lines: DataFrame, bom: DataFrame, setup: DataFrame
) -> DataFrame:
    """Add item_count and customs_xml, a single declaration of all its items, to each carton."""
    items = get_dutiable_items(cartons, lines, bom, setup).withColumn(
        "item", xml.element("ITEM", xml.field_elements(**ITEM_ELEMENTS))
    )
    items_by_carton = aggregate_by_key(
        items,
        ["lpn_id"],
        "sort_array(collect_list(struct(line_number, item))).item AS items",
    )
    document = xml.element(
        "INTERNATIONAL_SHIP_UNIT", xml.literal_elements(**DECLARATION_TERMS), "items"
    )
    return (
        cartons.join(items_by_carton, "lpn_id", "left")
        .withColumn("customs_xml", document)
        .selectExpr(
            *cartons.columns,
            "coalesce(array_size(items), 0) AS item_count",
            "customs_xml",
        )
    )
