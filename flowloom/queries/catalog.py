"""Catalog of the built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowloom.queries import (
    cleaning,
    datasets,
    features,
    graphs,
    models,
    reports,
    splits,
    streams,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            datasets,
            cleaning,
            splits,
            features,
            graphs,
            reports,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
