"""Registration of helper functions for use in Spark SQL."""

from pyspark.sql import SparkSession

from loadbay.functions.text import is_decimal, site_code
from loadbay.functions.xml_writer import escape_xml

# (name, return type, body) of each helper; all take a single string parameter named `value`.
SQL_HELPERS = (
    (
        "is_number",
        "INT",
        f"IF(value IS NULL OR value = '' OR {is_decimal('value')}, 1, 0)",
    ),
    ("site_code", "STRING", site_code("value")),
    ("xml_escape", "STRING", f"IF(value = '', NULL, {escape_xml('value')})"),
)


def register_sql_helpers(spark: SparkSession) -> None:
    """Register `is_number`, `site_code` and `xml_escape` as SQL UDFs, which Catalyst inlines."""
    for name, return_type, body in SQL_HELPERS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) "
            f"RETURNS {return_type} RETURN {body}"
        )
