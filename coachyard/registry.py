"""Registry of queries and jobs by name, used by the CLI and by code that runs all jobs."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("reports", "quality", "plans", "analytics", "models", "streaming")


def discover_jobs() -> dict[str, Job]:
    """Find all public functions that take ``(spark, source, ...)`` and return a DataFrame."""
    jobs = {}
    for package in (import_module(f"coachyard.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def writes_output(job: Job) -> bool:
    """Return whether the job writes to an ``output`` directory."""
    return "output" in inspect.signature(job).parameters
