"""Jobs that parse carrier responses, and reports on service latency and error rates.

The parsing jobs quarantine malformed responses and continue.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import responses, traffic
from loadbay.sources.problems import quarantine
from loadbay.sources.schemas import CARRIER_MESSAGES
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse


def parse_create_response(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each carton's tracking number and label URL, or its error, from create responses."""
    return read_responses(
        Warehouse(spark, export_dir, store_dir), responses.create_responses
    )


def parse_cancel_response(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the carton number and outcome (confirmed or refused) from each cancel response."""
    return read_responses(
        Warehouse(spark, export_dir, store_dir), responses.cancel_responses
    )


def parse_load_response(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse loaded cartons from each load response: -547 if already loaded, 0 on other errors."""
    return read_responses(
        Warehouse(spark, export_dir, store_dir), responses.load_responses
    )


def parse_manifest_response(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the trailer reports, or the error, from each manifest response."""
    return read_responses(
        Warehouse(spark, export_dir, store_dir), responses.manifest_responses
    )


def request_response_pairing(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Pair each request with the response directly after it in its session and compute latency."""
    messages = Warehouse(spark, export_dir, store_dir).messages
    return traffic.pair_adjacent(traffic.get_distinct_exchanges(messages)).drop(
        "requested_at"
    )


def approx_response_latency(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the service's median and tail latency per operation and day."""
    messages = Warehouse(spark, export_dir, store_dir).messages
    return traffic.compute_latency_percentiles(
        traffic.pair_adjacent(traffic.get_distinct_exchanges(messages))
    )


def carrier_error_summary(
    spark: SparkSession, export_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report each operation's daily and weekly error rates and its most frequent error."""
    return traffic.summarize_errors(Warehouse(spark, export_dir, store_dir).messages)


def read_responses(
    warehouse: Warehouse, parser: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse and materialize carrier responses, quarantining malformed ones."""
    parsed = materialize(parser(warehouse.messages))
    quarantine(
        warehouse, CARRIER_MESSAGES, parsed.where("outcome = 'unreadable'"), "outcome"
    )
    return parsed.drop("raw_text")
