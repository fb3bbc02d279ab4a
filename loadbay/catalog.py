"""Registry of all jobs, reports and streams, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from loadbay import plans, streaming


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions in `plans` and `streaming` that take `(spark, export_dir, ...)`."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "export_dir",
                ]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
