"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGES = ("cartilha.plans", "cartilha.streaming")
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, source)`` as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, sorted by module name."""
    for name in _PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))
