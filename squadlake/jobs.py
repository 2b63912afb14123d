"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from squadlake import plans, streaming
from squadlake.plans import sample_season

type Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return a module's functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> Jobs:
    """Return all batch and streaming jobs."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name != sample_season.__name__:
                jobs |= discover_jobs(import_module(module_info.name))
    return jobs


def get_sample_jobs() -> Jobs:
    """Return all jobs, runnable without options. Jobs that need dates use the sample season's."""
    return get_all_jobs() | discover_jobs(sample_season)
