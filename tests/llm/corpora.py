"""Synthetic documents and helpers for the tests."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa

from loadbay.plans.statements import build_statement

# Extra columns whose names deliberately collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "row_key",
    "document",
    "place",
    "kept",
    "count",
    "hash",
    "shard",
    "spans",
    "n_tokens",
)
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"{name} string" for name in COLLIDING_COLUMNS)
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "one"),
    (904, "ONE  two"),
    (905, "one\ttwo"),
    (906, "Ünï\xa0cödé 漢字\u2003😀 \x00 \x1c end\u0085"),
    (907, "a row that came twice"),
    (907, "a row that came twice"),
    (908, "one id with a first text"),
    (908, "the same id with another"),
    (None, "one two"),
    (None, "no id and no copy of this"),
    (None, None),
    (-5, " one "),
]


def to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, padding (doc_id, text) or (doc_id, text, lang) rows to match `SCHEMA`."""
    column_types = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    schema = pa.schema(
        column_types | {"n_chars": "int64"} | dict.fromkeys(COLLIDING_COLUMNS, "string")
    )
    extra_values = dict.fromkeys(COLLIDING_COLUMNS, "mine")
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) | extra_values for row in rows], schema
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 400) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    syllables = "ba de fi go ku la me ni po ru sa té vi wo zu ça ön ir el um".split()
    stems = [first + second for second in syllables for first in syllables]
    vocabulary = [stems[n % 400] + "x" * (n // 400) for n in range(vocab_size)]
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the DataFrame's rows as a multiset, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def by_sql(name: str, corpus_dir: str, table: str) -> Counter:
    """Run the named DuckDB statement on a table in `corpus_dir` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
        return Counter(connection.sql(build_statement(name)).fetchall())


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InPandas", "InArrow"))
