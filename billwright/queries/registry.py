"""Query registry used by the CLI and tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from billwright import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in :mod:`billwright.queries` subpackages, by name."""
    queries_by_name = {}
    for module_info in iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.ispkg:
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    queries_by_name[name] = function
    return queries_by_name
