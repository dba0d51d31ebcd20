"""Discover the named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickstream.plans import (
    analyst,
    clicks,
    dashboard,
    exports,
    feed,
    follows,
    market,
    metrics,
    models,
    store,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_TRADE_MODULES = (feed, metrics, store, dashboard, market)
_OTHER_MODULES = (text, clicks, follows, models, exports, analyst)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in _TRADE_MODULES + _OTHER_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
