"""Registry of jobs and the reference SQL that defines their expected output.

A job is a public function taking ``(spark, data_dir)`` in a package's ``jobs`` module. If its result can
be specified exactly, ``sql/<job>.sql`` in the same package holds a reference query that favors clarity
over performance. These queries are written for DuckDB over the raw tables and are only run by the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "reports",
    "audits",
    "purchasing",
    "inventory",
    "streaming",
    "models",
)

# Views shared by the reference queries, in dependency order.
_SHARED_VIEWS = (
    "plans/sql/_costed_sales.sql",
    "plans/sql/_delivered_files.sql",
    "reports/sql/_scopes.sql",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    modules = (import_module(f"tillbook.{package}.jobs") for package in JOB_PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load a self-contained reference SQL statement for each job that has one."""
    paths = {
        name: files(job.__module__.removesuffix(".jobs")) / "sql" / f"{name}.sql"
        for name, job in jobs().items()
    }
    return {
        name: with_shared_views(path.read_text("utf-8"))
        for name, path in paths.items()
        if path.is_file()
    }


def with_shared_views(statement: str) -> str:
    """Prepend the shared views as CTEs so that ``statement`` depends only on the raw tables."""
    views = ",\n".join(
        (files("tillbook") / path).read_text("utf-8") for path in _SHARED_VIEWS
    )
    return f"WITH\n{views}\nSELECT * FROM (\n{statement}\n)"
