"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_MODULES = (
    "bioactivity.jobs",
    "targets.jobs",
    "ingest.jobs",
    "archive.jobs",
    "revisions.jobs",
    "quality.jobs",
    "potency.jobs",
    "chemistry.jobs",
    "evidence.jobs",
    "networks.jobs",
    "learning.jobs",
    "streams.jobs",
    "steps.activities",
    "steps.associations",
    "steps.storage",
)


def get_all_jobs() -> dict[str, Job]:
    """Import the job modules and return their public functions, in module order."""
    return discover_jobs(
        *[import_module(f"assaylake.plans.{name}") for name in _MODULES]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
