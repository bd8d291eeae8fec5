"""Discover the package's jobs and load their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tillworks import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in `plans` and `streaming` that take (spark, data_dir, ...), keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _is_job_of(module_info.name, member):
                    jobs[name] = member
    return jobs


def equivalent_sql(job: Job) -> str | None:
    """Return DuckDB SQL that reproduces `job` from the input tables, or None if it has no fixed result."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job_of(module_name: str, member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
