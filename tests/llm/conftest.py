import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import SCHEMA, to_arrow_table


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return lambda rows: spark.createDataFrame(to_arrow_table(rows), SCHEMA).coalesce(3)


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple]:
    """Return the (doc_id, text, lang) rows of the sample corpus."""
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
