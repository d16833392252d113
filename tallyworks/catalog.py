"""Job discovery. A job is a public function in a `jobs` module that takes (spark, data_dir)."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from tallyworks import plans

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name and ordered by subject area."""
    packages = [
        f"{plans.__name__}.{subpackage.name}"
        for subpackage in pkgutil.iter_modules(plans.__path__)
    ]
    modules = [
        importlib.import_module(f"{package}.jobs")
        for package in [*packages, "tallyworks.streaming"]
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL, or None for model, sketch and sampling jobs."""
    package = job.__module__.rpartition(".")[0]
    sql_path = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
