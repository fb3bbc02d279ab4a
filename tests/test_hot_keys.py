"""Test that skew-aware operators match the standard joins and window functions they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadbay.operators import joins, ordering
from loadbay.operators.hot_keys import HOT_KEY_ROWS, find_hot_keys
from loadbay.operators.sizing import BROADCAST_BYTES
from tests.support.results import assert_same_rows, collect_records, values

ROWS = 3000


@pytest.fixture
def rows(spark, configure):
    """Return skewed data (1/3 key 0, 1/5 key 1) with ties in `place` and a mostly null `mark`."""
    configure(HOT_KEY_ROWS, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 < 3 THEN 1 ELSE id % 499 END AS key",
        "IF(id % 2 = 0, 50, pmod(hash(id), 100)) AS place",
        "IF(id % 333 = 0 OR id % 3 != 0 AND id % 7 = 0, id, NULL) AS mark",
    )


def test_find_hot_keys_detects_only_skewed_keys(rows):
    assert set(values(rows.where(find_hot_keys(rows, ["key"]).test), "key")) == {0, 1}
    assert find_hot_keys(rows, ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, rows, how):
    lookup_df = spark.range(0, 499, 2).selectExpr("id AS key", "-id AS found")
    expected = collect_records(rows.join(lookup_df, "key", how))
    assert_same_rows(joins.skew_join(rows, lookup_df, ["key"], ["id"], how), expected)


def test_skew_join_distributes_hot_key_across_partitions(spark, rows):
    joined_df = joins.skew_join(
        rows, spark.range(499).toDF("key"), ["key"], ["id"], "inner"
    )
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < ROWS / 4
    )


def test_rank_preserves_ties_across_buckets(rows):
    expected_df = rows.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy("place"))
    )
    assert_same_rows(
        ordering.with_rank(rows, "rank", ["key"], ["place"], ["id"]),
        collect_records(expected_df),
    )


def test_neighbours_match_lag_and_lead_across_all_null_buckets(rows):
    window = Window.partitionBy("key").orderBy("place", "id")
    expected_df = rows.select(
        "*",
        F.expr("lag(mark) IGNORE NULLS").over(window).alias("previous"),
        F.expr("lead(mark) IGNORE NULLS").over(window).alias("following"),
    )
    actual_df = ordering.with_neighbours(rows, ["key"], ["place", "id"], "mark")
    assert_same_rows(actual_df, collect_records(expected_df))


def test_surrogate_ids_are_unique_compact_and_deterministic(rows):
    id_pairs = values(
        ordering.with_surrogate_ids(rows, "new", ["id"], above=10**12), "new", "id"
    )
    assert len(dict(id_pairs)) == ROWS
    assert 10**12 < id_pairs[0][0] and id_pairs[-1][0] < 10**12 + 2 * ROWS
    repartitioned_df = ordering.with_surrogate_ids(
        rows.repartition(3), "new", ["id"], above=10**12
    )
    assert values(repartitioned_df, "new", "id") == id_pairs


def test_explode_sequence_is_contiguous_across_task_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "NUMBERS_PER_TASK", 3)
    exploded_df = ordering.explode_sequence(spark.range(-1, 8), "number", "id")
    assert values(exploded_df) == [
        (n, number) for n in range(8) for number in range(1, n + 1)
    ]


def test_dimension_is_broadcast_only_below_size_threshold(
    spark, rows, configure, capsys
):
    dimension_df = spark.range(499).toDF("key")
    joins.join_dimension(rows, dimension_df, "key").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    configure(BROADCAST_BYTES, 100)
    joins.join_dimension(rows, dimension_df, "key").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_running_max_propagates_across_buckets(rows):
    running_max = F.max("mark").over(Window.partitionBy("key").orderBy("place", "id"))
    actual_df = ordering.with_running_max(rows, ["key"], ["place", "id"], ["mark"])
    assert_same_rows(actual_df, collect_records(rows.withColumn("mark", running_max)))


def test_find_hot_keys_is_cached_per_dataframe_and_key(rows):
    assert find_hot_keys(rows, ["key"]) is find_hot_keys(rows, ["key"])
