"""Delivery and return addresses, built once per facility and joined to cartons."""

from pyspark.sql import Column, DataFrame

from loadbay.functions import xml_writer as xml
from loadbay.functions.text import render_template
from loadbay.operators.grouping import first_by
from loadbay.operators.joins import join_dimension

# Fallback for a missing store name.
_STORE_NAME = "'STORE ' || facility_alias_id"


def _store_override_sql(field: str) -> str:
    return f"coalesce(store_record.{field}, {field})"


_COUNTRY = (
    f"IF({_store_override_sql('country_code')} = 'CA', 'CANADA', 'UNITED STATES')"
)


def _postal_fields() -> Column:
    # The source has no phone number, so send the postal code to the carrier service instead.
    return xml.field_elements(
        StreetAddress=_store_override_sql("address_1"),
        Address1=_store_override_sql("address_2"),
        Address2=_store_override_sql("address_3"),
        City=_store_override_sql("city"),
        State=_store_override_sql("state_prov"),
        ZIPCode=_store_override_sql("postal_code"),
        Country=_COUNTRY,
        PhoneNumber=_store_override_sql("postal_code"),
    )


def with_delivery_address(
    cartons: DataFrame, facilities: DataFrame, how: str = "left"
) -> DataFrame:
    """Add company_name, zip_code, country and delivery_xml, preferring store over facility data."""
    company_sql = f"coalesce(store_record.ship_contact, {_STORE_NAME})"
    address_xml = xml.element(
        "ADDRESS",
        xml.literal_elements(Class="DELIVER_TO"),
        xml.field_elements(
            AddressCode="facility_alias_id",
            CompanyName=company_sql,
            IndividualName=_store_override_sql("facility_name"),
        ),
        _postal_fields(),
    )
    addresses = facilities.withColumn("delivery_xml", address_xml).selectExpr(
        "facility_alias_id AS d_facility_alias_id",
        f"{company_sql} AS company_name",
        f"{_store_override_sql('postal_code')} AS zip_code",
        f"{_COUNTRY} AS country",
        "delivery_xml",
    )
    return join_dimension(cartons, addresses, "d_facility_alias_id", how)


def with_return_address(cartons: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add shippoint_id, return_alias and return_xml, looked up by store and ship_via."""
    join_keys = ["d_facility_alias_id", "ship_via"]
    exploded_params = facilities.selectExpr(
        "facility_alias_id AS d_facility_alias_id", "posexplode(intl_params)"
    ).selectExpr("*", "col.*")
    ship_params = first_by(
        exploded_params, join_keys, "pos", ["shippoint_id", "return_store"]
    )
    address_xml = xml.element(
        "ADDRESS",
        xml.literal_elements(Class="RETURN"),
        xml.field_elements(
            CompanyName=f"coalesce(facility_name, {_STORE_NAME})",
            IndividualName=render_template("{contact_first_name} {contact_surname}"),
        ),
        _postal_fields(),
    )
    addresses = facilities.withColumn("return_xml", address_xml).selectExpr(
        "facility_alias_id AS return_alias", "return_xml"
    )
    with_return_alias = join_dimension(cartons, ship_params, join_keys).selectExpr(
        *cartons.columns,
        "shippoint_id",
        "coalesce(return_store, d_facility_alias_id) AS return_alias",
    )
    return join_dimension(with_return_alias, addresses, "return_alias")
