"""Registry of the batch queries and streaming jobs that can be run by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

_QUERY_MODULES = (
    "plans.positions",
    "plans.encounters",
    "plans.reconstructions",
    "plans.meetings",
    "plans.tracks",
    "plans.places",
    "plans.stored",
    "plans.learned",
)
_STREAM_MODULES = ("streaming.positions", "streaming.encounters", "streaming.tracks")


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch queries by name.

    Each takes a SparkSession, a directory of input tables and optional settings.
    """
    return _get_public_functions(_QUERY_MODULES)


def get_streams() -> dict[str, Callable[..., DataStreamWriter]]:
    """Return the streaming jobs by name.

    Each takes a streaming DataFrame of reports and a store path. Some also take ``overrides`` or
    ``areas``.
    """
    return _get_public_functions(_STREAM_MODULES)


def _get_public_functions(module_names: tuple[str, ...]) -> dict[str, Callable]:
    modules = [import_module(f"{__package__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
