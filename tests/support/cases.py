"""Run parametrized test cases concurrently, since Spark is mostly idle on such small datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected_cases(request, test_func, run_case) -> dict[pytest.Item, Future]:
    """Call `run_case` with each selected case's parameters and return the completed futures."""
    cases = [item for item in request.session.items if item.function is test_func]
    with ThreadPoolExecutor(6) as executor:
        return {
            case: executor.submit(run_case, **case.callspec.params) for case in cases
        }
