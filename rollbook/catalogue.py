"""Entry point discovery for the CLI and SQL views."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("reports", "jobs", "streaming")


def discover_entry_points(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions taking ``(spark, data_dir)`` in the given packages (default: all)."""
    entry_points = {}
    for package in packages or PACKAGES:
        parent = import_module(f"rollbook.{package}")
        for module_info in pkgutil.walk_packages(
            parent.__path__, f"{parent.__name__}."
        ):
            module = import_module(module_info.name)
            for name, value in vars(module).items():
                if _is_entry_point(name, value) and value.__module__ == module.__name__:
                    entry_points[name] = value
    return entry_points


def _is_entry_point(name: str, value: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(value):
        return False
    return list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
