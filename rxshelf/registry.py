"""Every folder-level query by name: functions of a session and an input folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "stock",
    "demand",
    "procurement",
    "logistics",
    "catalog",
    "quality",
    "models",
    "synthesis",
    "plans",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's `queries` module."""
    modules = [import_module(f"rxshelf.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
