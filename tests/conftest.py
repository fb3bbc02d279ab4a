import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadbay.functions.xml_reader import with_xml_fields
from loadbay.operators import notices, responses
from loadbay.plans.carrier.messaging import OUTBOX
from tests.support.awkward import generate_edge_case_tables
from tests.support.dock import DOCK
from tests.support.exports import Export
from tests.support.results import stored, values
from tests.support.stops import stoppable_writes

# Query planning and compilation dominate on small datasets; these settings reduce that overhead.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn400m -XX:ReservedCodeCacheSize=400m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TEST_SPARK_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving to expose timestamps that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    with stoppable_writes():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> Export:
    """Return an export with one month of typical warehouse data."""
    return Export(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(spark, data_dir) -> Export:
    """Return an export ten times the size of `sample`, large enough to evaluate estimates."""
    return Export(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Export:
    """Return a few hundred rows with nulls, duplicates, ties, malformed text and boundary values."""
    return Export(tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def export(spark, tmp_path) -> Export:
    """Return an export whose tables are empty until the test adds rows."""
    return Export(tmp_path / "export").add()


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def dock(export):
    return export.add(**DOCK)


@pytest.fixture
def sent(spark, export, store):
    """Return a function that lists the first word of each request's context, ordered by ID."""

    def get_request_types():
        outbox = values(
            stored(spark, export, store, OUTBOX), "req_resp_id", "message_context"
        )
        return [context.split()[0] for _, context in outbox]

    return get_request_types


@pytest.fixture
def parsed(monkeypatch) -> dict[str, list[int]]:
    """Spy on the XML parser, recording each notice's message_id and each response's req_resp_id."""
    parsed_ids = {"message_id": [], "req_resp_id": []}

    def record_ids_and_parse(df, *args):
        (id_column,) = parsed_ids.keys() & df.columns
        parsed_ids[id_column] += values(df, id_column)
        return with_xml_fields(df, *args)

    for module in (notices, responses):
        monkeypatch.setattr(module, "with_xml_fields", record_ids_and_parse)
    return parsed_ids


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_config = {}

    def set_config(key, value):
        original_config.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_config
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
