"""Read and write Parquet exports without Spark."""

import os
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.plans.statements import build_statement
from loadbay.sources.schemas import EXPORT_TABLES


class Export(os.PathLike):
    def __init__(self, folder: Path):
        self.folder = folder

    def __fspath__(self) -> str:
        return str(self.folder)

    __str__ = __fspath__

    def add(self, **tables: list[dict]) -> "Export":
        """Append one Parquet file to each given table, filling missing columns with null."""
        for name, table in EXPORT_TABLES.items():
            table_dir = self.folder / f"{name}.parquet"
            if name in tables or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                arrow_table = pa.Table.from_pylist(
                    tables.get(name, []), to_arrow_schema(table.schema)
                )
                # Write, then rename atomically so a running stream never reads a partial file.
                pq.write_table(arrow_table, table_dir / "_draft")
                (table_dir / "_draft").rename(
                    table_dir / f"part-{len(os.listdir(table_dir))}.parquet"
                )
        return self

    @cache
    def rows(self, name: str) -> list[SimpleNamespace]:
        """Return a table's rows, deduplicated and sorted by ID."""
        key = EXPORT_TABLES[name].key[0]
        by_id = {
            row[key]: row
            for row in pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        }
        return [
            SimpleNamespace(
                **{column: None if v == "" else v for column, v in by_id[i].items()}
            )
            for i in sorted(by_id)
        ]

    @cache
    def by_sql(self, name: str) -> list[dict]:
        """Run one of the library's DuckDB statements and return its rows."""
        return self.by_sql_with(name)

    def by_sql_with(self, name: str, **overrides: list[dict]) -> list[dict]:
        """Run a DuckDB statement, substituting the rows in `overrides` for the named tables."""
        with duckdb.connect() as conn:
            for table_name, table in EXPORT_TABLES.items():
                path = self.folder / f"{table_name}.parquet"
                if table_name in overrides:
                    schema = to_arrow_schema(table.schema)
                    conn.register(
                        table_name, pa.Table.from_pylist(overrides[table_name], schema)
                    )
                else:
                    files = path / "*.parquet" if path.is_dir() else path
                    conn.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
            result = conn.sql(build_statement(name))
            columns = result.columns
            return [dict(zip(columns, row)) for row in result.fetchall()]
