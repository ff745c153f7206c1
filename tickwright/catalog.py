"""Discovery of all available jobs and queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickwright import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` taking ``(spark, data_dir)``."""
    return _find_functions_by_param("data_dir")


def steps() -> dict[str, Callable[..., DataFrame]]:
    """Return the downstream steps, which take ``(spark, folder)`` and read a job's output there."""
    return _find_functions_by_param("folder")


def _find_functions_by_param(second_param: str) -> dict[str, Callable[..., DataFrame]]:
    functions_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                parameters = list(inspect.signature(function).parameters)
                if is_public_definition and parameters[:2] == ["spark", second_param]:
                    functions_by_name[name] = function
    return dict(sorted(functions_by_name.items()))
