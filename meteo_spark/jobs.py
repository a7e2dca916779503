"""Registry of jobs that run on a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "climate", "models", "streaming")


def all_jobs() -> dict[str, Job]:
    """Discover all ``run_<name>`` functions in the job packages, keyed by ``<name>``."""
    jobs = {}
    for package in (
        importlib.import_module(f"meteo_spark.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if name.startswith("run_"):
                    jobs[name.removeprefix("run_")] = function
    return jobs
