"""Registry of jobs that can be run by name.

A job takes a Spark session and an input directory, followed only by optional parameters, and returns a DataFrame.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "reports",
    "analytics",
    "models",
    "streaming",
)

Job = Callable[..., DataFrame]
J = TypeVar("J", bound=Job)

_jobs: dict[str, Job] = {}


def job(function: J) -> J:
    """Register ``function`` as a CLI job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"staymart.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
