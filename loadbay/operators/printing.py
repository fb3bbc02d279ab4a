"""Printer metrics derived from print commands: reprints, late prints, load and sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import format_date, seconds_between
from loadbay.operators.commands import with_carton
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.hot_keys import materialize_for_sampling
from loadbay.operators.joins import skew_join
from loadbay.operators.ordering import with_neighbours
from loadbay.operators.shipments import CLOSE_SCAN, SHIPMENT, get_trailer_scans

# A HyperLogLog sketch with 2**15 buckets has a standard error of 0.6 percent.
SKETCH_PRECISION = 15

# Sliding window used to measure printer load.
LOAD_WINDOW = "15 minutes"
LOAD_SLIDE = "5 minutes"

# Maximum inactivity gap within a printer session.
SESSION_GAP = "5 minutes"


def get_top_reprinted_cartons(prints: DataFrame, top_n: int) -> DataFrame:
    """Return each printer's `top_n` most reprinted cartons; tasks emit only their local top N."""
    reprinted = aggregate_by_key(
        prints,
        ["printer", "carton_number"],
        "count(*) AS prints",
        "min(command_time) AS first_print",
        "max(command_time) AS last_print",
    ).where("prints > 1")
    return reprinted.selectExpr(
        "printer",
        "row_number() OVER (PARTITION BY printer ORDER BY prints DESC, carton_number) AS place",
        "* EXCEPT (printer)",
    ).where(f"place <= {top_n}")


def distinct_cartons(prints: DataFrame) -> DataFrame:
    """Count prints and approximate distinct cartons per printer, by day and across all days."""
    daily_sketches = aggregate_by_key(
        prints.where("command_time IS NOT NULL").selectExpr(
            "printer", f"{format_date('command_time')} AS day", "carton_number"
        ),
        ["printer", "day"],
        "count(*) AS prints",
        f"hll_sketch_agg(carton_number, {SKETCH_PRECISION}) AS sketch",
    )
    return aggregate_by_key(
        daily_sketches.selectExpr("*", "explode(array(day, '(all)')) AS print_day"),
        ["printer", "print_day"],
        "sum(prints) AS prints",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_cartons",
    )


def find_late_prints(
    prints: DataFrame, cartons: DataFrame, shipments: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return prints made after the carton's trailer closed, with previous and next close times."""
    timestamped_prints = materialize_for_sampling(
        prints.where("command_time IS NOT NULL")
    )
    shipment_prints = with_carton(timestamped_prints, ["feed_id"], cartons, SHIPMENT)
    print_events = shipment_prints.where(f"{SHIPMENT} IS NOT NULL").selectExpr(
        SHIPMENT,
        "command_time AS moment",
        "false AS is_close",
        "feed_id AS id",
        "carton_number",
    )
    close_events = get_trailer_scans(scans, shipments, CLOSE_SCAN).selectExpr(
        SHIPMENT,
        "mod_date_time AS moment",
        "is_close",
        "scan_id AS id",
        "moment AS close_time",
    )
    timeline = materialize_for_sampling(
        print_events.unionByName(close_events, allowMissingColumns=True)
    )
    return (
        with_neighbours(
            timeline, [SHIPMENT], ["moment", "is_close", "id"], "close_time"
        )
        .where("NOT is_close AND previous IS NOT NULL")
        .selectExpr(
            "id AS feed_id",
            "carton_number",
            SHIPMENT,
            "previous AS closed_at",
            f"{seconds_between('previous', 'moment')} AS seconds_after",
            "following AS next_closed_at",
        )
    )


def compute_sliding_window_load(
    prints: DataFrame, touched_by: DataFrame | None = None
) -> DataFrame:
    """Count prints and distinct cartons per printer and sliding window.

    If `touched_by` is given, only the windows containing those prints are computed.
    """

    def assign_windows(df: DataFrame) -> DataFrame:
        windowed = df.withColumn(
            "window", F.window("command_time", LOAD_WINDOW, LOAD_SLIDE)
        )
        return windowed.selectExpr(
            "*", "window.start AS window_start", "window.end AS window_end"
        )

    keys = ["printer", "window_start", "window_end"]
    windowed_prints = assign_windows(prints)
    if touched_by is not None:
        affected_windows = assign_windows(touched_by).select(*keys).distinct()
        windowed_prints = skew_join(
            windowed_prints, affected_windows, keys, ["feed_id"], "left_semi"
        )
    return aggregate_by_key(
        windowed_prints,
        keys,
        "count(*) AS prints",
        "count(DISTINCT carton_number) AS distinct_cartons",
    )


def compute_session_changes(stored_sessions: DataFrame, prints: DataFrame) -> DataFrame:
    """Return the session upserts and deletes for new prints; null `prints` marks a delete.

    Each new minute starts as its own session and is merged with any within `SESSION_GAP`.
    Pre-aggregating by minute caps each printer at 1,440 rows a day.
    """
    new_sessions = aggregate_by_key(
        prints, ["printer", "command_time"], "count(*) AS prints"
    ).selectExpr(
        "printer",
        "command_time AS session_start",
        "command_time AS last_print",
        "prints",
    )
    earliest = aggregate_by_key(
        new_sessions, ["printer"], "min(session_start) AS earliest"
    )
    gap = f"INTERVAL {SESSION_GAP}"
    merge_candidates = stored_sessions.join(earliest, "printer").where(
        f"last_print >= earliest - {gap}"
    )
    sessions = new_sessions.selectExpr("*", "true AS is_new").unionByName(
        merge_candidates.selectExpr(*new_sessions.columns, "false AS is_new")
    )
    window_spec = "PARTITION BY printer ORDER BY session_start, is_new"
    previous_end = f"max(last_print) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized = sessions.selectExpr(
        "*", f"session_start > {previous_end} + {gap} AS opens"
    ).selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS burst")
    merged = aggregate_by_key(
        sessionized,
        ["printer", "burst"],
        "min(session_start) AS first",
        "max(last_print) AS last_print",
        "sum(prints) AS total",
        "collect_list(session_start) FILTER (WHERE NOT is_new) AS absorbed",
        "bool_or(is_new) AS changed",
    )
    return (
        merged.where("changed")
        .selectExpr(
            "*", "explode(array_union(array(first), absorbed)) AS session_start"
        )
        .selectExpr("*", "IF(session_start = first, total, NULL) AS prints")
    )
