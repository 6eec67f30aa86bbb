"""Submit independent Spark jobs concurrently, so that they share the cluster instead of waiting for each other."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def parallel_map[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Apply ``func`` to all items concurrently. If one call fails, the others finish before the error is raised."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent callables concurrently and return their results in order."""
    return parallel_map(spark, lambda func: func(), funcs)


class SerialExecutor:
    """Runs callables sequentially on a background thread. After a failure, all later ones fail without running.

    Exiting the ``with`` block waits for all of them and re-raises the failure, if any.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._thread = ThreadPoolExecutor(1)
        self._last: Future | None = None

    def submit[R](self, func: Callable[[], R]) -> Future[R]:
        previous_future = self._last

        def run_after_previous() -> R:
            if previous_future:
                previous_future.result()
            return func()

        self._last = self._thread.submit(
            inheritable_thread_target(self._spark)(run_after_previous)
        )
        return self._last

    def __enter__(self) -> SerialExecutor:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        try:
            if self._last and not exc_type:
                self._last.result()
        finally:
            self._thread.shutdown()
