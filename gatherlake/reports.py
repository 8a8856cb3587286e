"""Discover the report jobs whose only required input is the raw directory."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "analytics", "network", "sketches", "models", "trace")


def discover_reports() -> dict[str, Report]:
    """Return the public job functions that require only ``(spark, raw_dir)``, keyed by name."""
    reports = {}
    for package in (import_module(f"gatherlake.{name}") for name in _PACKAGES):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if func.__module__ == module.name and _is_report(func):
                    reports[name] = func
    return reports


def _is_report(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required_params = [
        p.name for p in parameters if p.default is inspect.Parameter.empty
    ]
    return required_params == ["spark", "raw_dir"] and not func.__name__.startswith("_")
