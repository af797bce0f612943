"""Lookup of jobs and their reference SQL queries by name."""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from knotwork.jobs import (
    companies,
    loading,
    models,
    neighbors,
    networks,
    quality,
    searches,
    streams,
    tables,
    upkeep,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    tables,
    loading,
    searches,
    neighbors,
    quality,
    upkeep,
    companies,
    networks,
    models,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return all graph jobs keyed by name, in module order."""
    return collect_jobs(*_JOB_MODULES)


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def result_sql() -> dict[str, str]:
    """Map job names to equivalent DuckDB queries over the input tables."""
    sql_dir = resources.files("knotwork.jobs") / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
    }
