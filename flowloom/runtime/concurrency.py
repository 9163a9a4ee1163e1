"""Submitting independent Spark actions side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` at the same time and return their results in order.

    One step's tasks fill the cores that the last tasks of another leave idle. The steps keep the
    caller's job group, and all of them have ended when this returns or raises.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [step.result() for step in running]


def lazy(method: Callable[[Any], Any]) -> cached_property:
    """A `cached_property` that is computed only once even when steps that run together all ask for it."""
    name = method.__name__

    @wraps(method)
    def computed_once(instance: Any) -> Any:
        cache = vars(instance)
        with cache.setdefault(f"_{name}_lock", Lock()):
            if name not in cache:
                cache[name] = method(instance)
        return cache[name]

    return cached_property(computed_once)
