import threading

import pytest

from loadbay.plans.together import run_concurrently


def test_steps_run_concurrently_with_isolated_copies_of_caller_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def run_step(name):
        inherited = sc.getLocalProperty("tests.owner")
        sc.setLocalProperty("tests.owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("tests.owner")

    sc.setLocalProperty("tests.owner", "caller")
    results = run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b"))
    sc.setLocalProperty("tests.owner", None)
    assert results == [("caller", "a"), ("caller", "b")]


def test_exception_is_raised_only_after_other_steps_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
