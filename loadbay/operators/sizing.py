"""Estimate DataFrame sizes from file statistics without triggering a Spark job."""

from pyspark.sql import DataFrame

# Config key and default for the maximum on-disk size of a broadcast table.
BROADCAST_BYTES = "spark.loadbay.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 2**20

# On-disk bytes per task: the minimum for compute-heavy work, and the size where scans split well.
MIN_BYTES_PER_TASK = 2**18
BYTES_PER_SCAN_TASK = 2**23


def input_bytes(rows: DataFrame) -> int:
    """Return the total on-disk size of the DataFrame's inputs, or a very large value if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimate_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, based on its input size.

    Assumes the DataFrame has no more rows than its inputs.
    """
    threshold = rows.sparkSession.conf.get(
        BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)
    )
    return input_bytes(rows) <= int(threshold)


def is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether the planner will broadcast the table automatically, avoiding a shuffle."""
    estimated_bytes = _estimate_size_bytes(table._jdf.queryExecution().optimizedPlan())
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition compute-heavy input whose files are too few and small to scan in parallel."""
    size_bytes = input_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    if (
        num_tasks > 1
        and size_bytes < num_cores * BYTES_PER_SCAN_TASK
        and len(rows.inputFiles()) < num_tasks
    ):
        return rows.repartition(num_tasks)
    return rows


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
