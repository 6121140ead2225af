"""Predefined jobs that run on a directory of the standard tables.

Every public job function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data use a new
directory under ``spark.checkpoint.dir``, and jobs that send events use a dry-run collector.
If a job's result can be expressed in SQL, an equivalent DuckDB query is defined as a constant after the job, and
the tests verify that both return the same rows.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
