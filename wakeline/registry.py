"""The jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("wakeline.plans", "wakeline.streaming")

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Offer a function of (session, data folder, **options) on the command line."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
