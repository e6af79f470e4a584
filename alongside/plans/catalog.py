"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from alongside.plans import (
    encounters,
    exchange,
    learning,
    movement,
    networks,
    places,
    positions,
    quality,
    reports,
    streams,
)

_QUERY_MODULES = (
    encounters,
    positions,
    exchange,
    places,
    quality,
    reports,
    movement,
    networks,
    learning,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and get_type_hints(function)["return"] is DataFrame
}
