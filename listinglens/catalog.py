"""Job discovery. A job is a public function whose first parameters are ``spark, data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from listinglens import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs keyed by name, in module order."""
    jobs: dict[str, Job] = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            module_jobs = get_module_jobs(importlib.import_module(module.name))
            if duplicate_names := module_jobs.keys() & jobs.keys():
                raise RuntimeError(
                    f"{module.name} reuses the job names {sorted(duplicate_names)}"
                )
            jobs |= module_jobs
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: func
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }
