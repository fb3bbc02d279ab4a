"""Setup table lookups and builders for the setup rows that new stores require."""

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.functions.text import parse_digits, is_decimal
from loadbay.operators.grouping import first_by

# Facility type bits that identify a store, and the code type and record type of its code row.
STORE_TYPE_BITS = 64
STORE_CODE = "537"
STORE_RECORD = "S"

# A store's carton numbers consist of this prefix, the store number and a counter in this range.
COUNTER_PREFIX = "8"
COUNTER_RANGE = (1, 99999)


def get_code_rows(setup: DataFrame, code_type: str, *extra_keys: str) -> DataFrame:
    """Deduplicate a code type's rows by code_id and `extra_keys`, keeping the lowest setup_id.

    `candidates` holds the row count for each key before deduplication.
    """
    code_rows = setup.where(f"code_type = '{code_type}'")
    columns = ["setup_id", "carrier_code", "code_value"]
    return first_by(
        code_rows,
        ["code_id", *extra_keys],
        "setup_id",
        columns,
        "count(*) AS candidates",
    )


def get_route_aliases(setup: DataFrame) -> DataFrame:
    """Return the alias of each static route."""
    return setup.where("code_type = 'ROUTE'").selectExpr(
        "setup_id AS static_route_id", "code_id AS route_alias_id"
    )


def get_load_part_size(setup: DataFrame) -> int:
    """Return the number of cartons per load part from the control row, or the default."""
    size_sql = parse_digits("trim(substr(code_value, 5, 4))", 4)
    control_rows = setup.where("code_type = 'WSP' AND code_id = 'WSP'").orderBy(
        "setup_id"
    )
    row = control_rows.selectExpr(size_sql).first()
    return (row and row[0]) or codes.CARTONS_PER_REQUEST


def build_missing_store_codes(facilities: DataFrame, setup: DataFrame) -> DataFrame:
    """Build a code row for each operational store that has none."""
    stores = facilities.where(
        f"facility_type_bits = {STORE_TYPE_BITS} AND is_operational = 1 "
        f"AND {_is_store_number('facility_alias_id')}"
    ).selectExpr("facility_alias_id AS code_id")
    return stores.join(_get_store_codes(setup), "code_id", "left_anti").selectExpr(
        f"'{STORE_CODE}' AS code_type",
        "code_id",
        f"'{STORE_RECORD}' AS qualifier",
        "'Store ' || code_id AS code_value",
        "'Store ' || code_id || ' Nextup' AS code_desc",
    )


def build_missing_store_counters(setup: DataFrame) -> DataFrame:
    """Build a carton number counter for each store that has a code row but no counter."""
    stores = _get_store_codes(setup).where(
        f"startswith(code_value, 'Store') AND {_is_store_number('code_id')}"
    )
    counters = setup.where("code_type = 'COUNTER'")
    return (
        stores.select("code_id")
        .distinct()
        .join(counters, "code_id", "left_anti")
        .selectExpr(
            "'COUNTER' AS code_type",
            "code_id",
            f"'{COUNTER_PREFIX}' || code_id AS code_value",
            f"{COUNTER_RANGE[0]} AS start_nbr",
            f"{COUNTER_RANGE[1]} AS end_nbr",
        )
    )


def build_missing_store_rows(facilities: DataFrame, setup: DataFrame) -> DataFrame:
    """Build the missing store code rows and counters, including counters for the new code rows."""
    new_codes = build_missing_store_codes(facilities, setup)
    new_counters = build_missing_store_counters(
        setup.unionByName(new_codes, allowMissingColumns=True)
    )
    return new_codes.unionByName(new_counters, allowMissingColumns=True)


def _get_store_codes(setup: DataFrame) -> DataFrame:
    return setup.where(f"code_type = '{STORE_CODE}' AND qualifier = '{STORE_RECORD}'")


def _is_store_number(column: str) -> str:
    return f"length({column}) = 4 AND {is_decimal(column)}"
