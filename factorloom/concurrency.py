"""Submit independent Spark actions concurrently, so that one job's last tasks overlap with the next job's first."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all actions to completion, even if one fails, then return the results or raise the first error."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def shared(action: Callable[[], T]) -> Callable[[], T]:
    """Memoise an action across threads. The first caller runs it, and the others block until its result is cached."""
    cached_action, lock = cache(action), Lock()

    def get_result() -> T:
        with lock:
            return cached_action()

    return get_result
