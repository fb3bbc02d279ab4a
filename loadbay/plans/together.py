"""Run a job's independent writes concurrently, so that small ones do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future
from contextvars import copy_context

from pyspark import InheritableThread
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results, raising a failure only after all finish.

    Each step inherits the caller's job group and scratch scope.
    """
    futures = [Future() for _ in steps]
    threads = [
        InheritableThread(
            copy_context().run, args=(_run_step, future, step), session=spark
        )
        for future, step in zip(futures, steps)
    ]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result() for future in futures]


def _run_step(outcome: Future, step: Callable[[], object]) -> None:
    try:
        outcome.set_result(step())
    except BaseException as exc:
        outcome.set_exception(exc)
