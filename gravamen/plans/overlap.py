"""Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 24


@contextmanager
def overlapping(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action in the caller's job group and returns its future.

    On exit, waits for all actions and re-raises the first exception in submission order. Actions
    start in submission order, so an action can safely wait on an earlier one.
    """
    futures: list[Future] = []

    def submit(action: Callable, *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        yield submit
    for future in futures:
        future.result()
