"""Registry of the jobs available from the command line."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

JOB_PACKAGES = ("investigations", "loading", "models", "plans", "reports", "streaming")

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a job. It must take a SparkSession as its first argument and return a DataFrame."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name and sorted by module."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"walletwatch.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda item: item[1].__module__))
