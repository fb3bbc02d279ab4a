"""Planning metrics: shipment volume by carrier, dock cycle times and frequent items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions.times import format_date, seconds_between
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.shipments import (
    CARRIER,
    SHIPMENT,
    compute_close_dates,
    aggregate_departures,
)

ROLLUP_KEYS = ("carrier", "ship_via", "created_day")

# Percentiles reported for each cycle stage.
PERCENTILES = (50, 95)

# Bin width of the coarse duration histogram. Within a bin, durations are counted per second.
HISTOGRAM_BIN_SECONDS = 4096

# Minimum share of lines for a frequent item. The sketch error is within an eighth of this share.
FREQUENT_ITEM_MIN_SHARE = 0.001
SKETCH_MAX_ITEMS = 20_000
SKETCH_MERGE_GROUPS = 256


def compute_volume_rollup(shipments: DataFrame) -> DataFrame:
    """Roll up closed shipment totals by carrier, ship via and day."""
    closed_shipments = shipments.where(f"shipment_status = {codes.CLOSED}").selectExpr(
        f"coalesce({CARRIER}, '(none)') AS carrier",
        "coalesce(assigned_ship_via, '(none)') AS ship_via",
        f"coalesce({format_date('created_dttm')}, '(none)') AS created_day",
        "d_facility_id",
        "1L AS shipment_count",
        "cartons",
        "coalesce(weight, 0) AS weight",
        "coalesce(quantity, 0) AS quantity",
    )
    measures = ("cartons", "weight", "quantity")
    sum_exprs = [f"sum({name}) AS {name}" for name in ("shipment_count", *measures)]
    # Pre-aggregate at the finest grain because a rollup duplicates each input row once per level.
    pre_aggregated = aggregate_by_key(
        closed_shipments, [*ROLLUP_KEYS, "d_facility_id"], *sum_exprs
    )
    rolled_up = pre_aggregated.rollup(*ROLLUP_KEYS).agg(
        F.expr(f"{len(ROLLUP_KEYS)} - bit_count(grouping_id()) AS rollup_level"),
        F.expr("count(DISTINCT d_facility_id) AS destinations"),
        *map(F.expr, sum_exprs),
    )
    return rolled_up.selectExpr(
        "rollup_level",
        *(f"coalesce({key}, '(all)') AS {key}" for key in ROLLUP_KEYS),
        "shipment_count",
        "destinations",
        *measures,
    )


def compute_cycle_times(
    shipments: DataFrame, scans: DataFrame, cartons: DataFrame
) -> DataFrame:
    """Compute exact percentiles of trailer loading and waiting times per carrier."""
    closed_shipments = shipments.where(f"shipment_status = {codes.CLOSED}")
    loading_seconds = seconds_between("created_dttm", "close_date_first")
    waiting_seconds = seconds_between("close_date_last", "first_shipped")
    durations = (
        closed_shipments.join(compute_close_dates(scans, closed_shipments), SHIPMENT)
        .join(aggregate_departures(cartons), SHIPMENT, "left")
        .selectExpr(
            f"coalesce({CARRIER}, '(none)') AS carrier",
            f"stack(2, 'loading', {loading_seconds}, 'waiting', {waiting_seconds}) AS (stage, seconds)",
        )
        .where("seconds >= 0")
    )
    return _compute_percentiles(durations, ["carrier", "stage"])


def find_frequent_items(lines: DataFrame, bom: DataFrame) -> DataFrame:
    """Find items on at least `FREQUENT_ITEM_MIN_SHARE` of lines with a single-pass top-k sketch.

    Only sketches are shuffled. They are merged in two stages so no single task receives them all.
    """
    items = lines.where("item_id IS NOT NULL").selectExpr(
        "item_id", f"pmod(spark_partition_id(), {SKETCH_MERGE_GROUPS}) AS merger"
    )
    partial_sketches = aggregate_by_key(
        items,
        ["merger"],
        f"approx_top_k_accumulate(item_id, {SKETCH_MAX_ITEMS}) AS sketch",
        "count(*) AS line_count",
    )
    # Use a constant key: on empty input, a global aggregate would fail to combine zero sketches.
    merged_sketch = aggregate_by_key(
        partial_sketches.withColumn("merger", F.lit(0)),
        ["merger"],
        f"approx_top_k_combine(sketch, {SKETCH_MAX_ITEMS}) AS sketch",
        "sum(line_count) AS line_count",
    )
    # The cutoff is below the minimum share by more than the sketch error; fewer than k items pass.
    top_k_expr = f"approx_top_k_estimate(sketch, {round(2 / FREQUENT_ITEM_MIN_SHARE)})"
    frequent_items = (
        merged_sketch.selectExpr("line_count", f"inline({top_k_expr})")
        .where(f"count >= {0.75 * FREQUENT_ITEM_MIN_SHARE} * line_count")
        .selectExpr("item AS item_id", "count AS approx_lines")
    )
    completeness = aggregate_by_key(
        bom.withColumnRenamed("item_id_hdr", "item_id"),
        ["item_id"],
        "every(quantity_dtl IS NOT NULL AND unit_weight_dtl IS NOT NULL AND tariff IS NOT NULL) "
        "AS data_complete",
    )
    return frequent_items.join(completeness, "item_id", "left").fillna(
        {"data_complete": False}
    )


def _compute_percentiles(durations: DataFrame, keys: list[str]) -> DataFrame:
    """Compute nearest-rank percentiles from a two-level histogram to avoid sorting whole groups."""
    partition_by = ", ".join(keys)
    histogram = (
        durations.selectExpr(
            *keys, f"seconds div {HISTOGRAM_BIN_SECONDS} AS band", "seconds"
        )
        .groupBy(*keys, "band", "seconds")
        .count()
    )
    bin_offsets = aggregate_by_key(
        histogram, [*keys, "band"], "sum(count) AS in_band"
    ).selectExpr(
        *keys,
        "band",
        f"sum(in_band) OVER (PARTITION BY {partition_by} ORDER BY band) - in_band AS before_band",
        f"sum(in_band) OVER (PARTITION BY {partition_by}) AS total",
    )
    cumulative_counts = histogram.join(bin_offsets, [*keys, "band"]).selectExpr(
        "*",
        f"before_band + sum(count) OVER (PARTITION BY {partition_by}, band ORDER BY seconds) AS place",
    )
    return aggregate_by_key(
        cumulative_counts,
        keys,
        "max(total) AS shipment_count",
        *(
            f"min(seconds) FILTER (WHERE 100 * place >= {percentile} * total) AS p{percentile}_seconds"
            for percentile in PERCENTILES
        ),
        "max(seconds) AS max_seconds",
    )
