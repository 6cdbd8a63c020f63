"""Discovery of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import plinth.queries

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query packages, keyed by name."""
    modules = pkgutil.iter_modules(plinth.queries.__path__, "plinth.queries.")
    packages = [
        importlib.import_module(module.name) for module in modules if module.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
