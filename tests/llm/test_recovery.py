"""Test that results are unchanged when shuffle output is lost after some reduce tasks finish."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from loadbay.llm import queries
from tests.llm.corpora import collect_multiset

# Each report uses the smallest corpus for which its shuffles have more reduce tasks than cores.
REPORTS = [
    (queries.best_fit_packing, "sf0.01"),
    (queries.line_dedup, "sf0.01"),
    (queries.simhash_dedup, "sf0.01"),
    (queries.exact_dedup, "sf0.1"),
    (queries.suffix_dedup, "sf0.01"),
    (queries.hash_sharding, "sf0.01"),
    (queries.bpe_round_trip, "sf0.1"),
    (queries.quality_rules, "sf0.01"),
    (queries.warc_round_trip, "sf0.1"),
    (queries.phrase_collocations, "sf0.01"),
]


def run_with_shuffle_loss(spark, action: Callable) -> tuple[object, int]:
    """Run `action`, dropping shuffle output once per job; return (result, retried stage count)."""
    status_tracker = spark.sparkContext.statusTracker()
    done = Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def is_partially_complete(stage) -> bool:
        return (
            stage
            and 0 < stage.numCompletedTasks < stage.numTasks - stage.numActiveTasks
        )

    def inject_shuffle_loss() -> set[int]:
        affected_jobs, retried_stages = set(), set()
        while not done.wait(0.002):
            stages = list(
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds())
            )
            retried_stages |= {
                stage.stageId for stage in stages if stage and stage.currentAttemptId
            }
            if any(map(is_partially_complete, stages)) and (
                jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs
            ):
                affected_jobs |= jobs
                map_output_tracker.removeOutputsOnExecutor(
                    spark.sparkContext._jsc.sc().env().executorId()
                )
        return retried_stages

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            result = action()
        finally:
            done.set()
    return result, len(future.result())


@pytest.mark.parametrize(("report", "scale"), REPORTS)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, configure, data_dir, report, scale
):
    corpus_dir = str(data_dir / scale)
    expected = collect_multiset(report(spark, corpus_dir))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 4 * spark.sparkContext.defaultParallelism)
    for _ in range(3):
        actual, num_retried = run_with_shuffle_loss(
            spark, lambda: collect_multiset(report(spark, corpus_dir))
        )
        assert actual == expected
        if num_retried:
            return
    pytest.skip("every stage ended before its input could be lost")
