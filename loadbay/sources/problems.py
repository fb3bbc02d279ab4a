"""Error and quarantine tables, where jobs record invalid input instead of failing."""

from functools import reduce

from pyspark.sql import DataFrame

from loadbay.sources.schemas import Table
from loadbay.sources.warehouse import Warehouse

ERRORS = Table(
    "errors",
    ("job", "subject", "subject_id", "reason"),
    "job string, subject string, subject_id string, reason string",
)

QUARANTINE = Table(
    "quarantine",
    ("row_id", "source", "reason"),
    "source string, row_id bigint, reason string, raw_text string",
)


def build_error_entries(
    df: DataFrame, subject: str, subject_id_expr: str, reason_expr: str
) -> DataFrame:
    """Build entries for `record_errors`, using SQL expressions for the subject id and reason."""
    return df.selectExpr(
        f"'{subject}' AS subject",
        f"CAST({subject_id_expr} AS STRING) AS subject_id",
        f"{reason_expr} AS reason",
    )


def record_errors(warehouse: Warehouse, job_name: str, *error_dfs: DataFrame) -> None:
    """Insert entries into the errors table idempotently, so that reruns add no duplicates."""
    entries_df = reduce(DataFrame.unionByName, error_dfs).selectExpr(
        f"'{job_name}' AS job", "*"
    )
    warehouse.stored(ERRORS).add_new(entries_df)


def quarantine(
    warehouse: Warehouse, source: Table, df: DataFrame, reason_expr: str
) -> None:
    """Quarantine rows idempotently; `df` must have the source table's id column and `raw_text`."""
    entries_df = df.selectExpr(
        f"'{source.name}' AS source",
        f"{source.key[0]} AS row_id",
        f"{reason_expr} AS reason",
        "raw_text",
    )
    warehouse.stored(QUARANTINE).add_new(entries_df)
