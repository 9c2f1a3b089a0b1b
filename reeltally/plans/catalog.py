"""Discover runnable jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reeltally.plans import (
    activity,
    churn,
    cohorts,
    dashboard,
    exports,
    first_day,
    models,
    quality,
    reconciliation,
    refresh,
    segments,
    studies,
)

PLAN_MODULES = (
    refresh,
    exports,
    dashboard,
    activity,
    cohorts,
    segments,
    churn,
    first_day,
    reconciliation,
    quality,
    models,
    studies,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions that match the job signature, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if not name.startswith("_")
        and _is_job(function)
        and function.__module__ == module.__name__
    }


def get_job_options(job: Callable[..., DataFrame]) -> list[str]:
    """Return the names of a job's optional parameters, such as ``output_dir`` or ``date_from``."""
    return list(inspect.signature(job).parameters)[2:]


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate):
        return False
    signature = inspect.signature(candidate)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
