"""Predefined jobs. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Input tables are never modified. Jobs that write use a copy in the session's shared directory; to
modify a real replica, call the job's underlying function with your own target.

If a job can be expressed in plain SQL, an adjacent `<job>.sql` file holds the equivalent DuckDB query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each subpackage's `jobs` module, keyed by name."""
    modules = [
        import_module(f"{__name__}.{subpackage.name}.jobs")
        for subpackage in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the SQL equivalent of `job`, if any. It omits columns with random or unspecified values."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
