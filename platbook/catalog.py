"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from platbook.plans import (
    extraction,
    files,
    listing,
    pages,
    predictions,
    profiles,
    records,
    studies,
)
from platbook.streaming import archive, captures, downloads


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Collect every public function defined in the given modules as a job, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    listing,
    extraction,
    pages,
    files,
    records,
    profiles,
    studies,
    predictions,
    captures,
    downloads,
    archive,
)
