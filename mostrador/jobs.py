"""Discovery of the jobs that run on a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "reports", "matching", "models", "streaming")


def discover_jobs() -> dict[str, Job]:
    """Return the ``(spark, data_dir)`` functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"mostrador.{package}.jobs") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
