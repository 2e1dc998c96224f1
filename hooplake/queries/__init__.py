"""Predefined queries over a directory of source tables, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it against a temporary lake and returns the stored output. Where the
result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the query holds the DuckDB
equivalent, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hooplake.queries import (
    gold,
    health,
    ingest,
    models,
    players,
    steps,
    streams,
    teams,
)

MODULES = (ingest, gold, health, players, teams, models, streams, steps)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
