"""Concurrent submission of independent writes, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_WRITES = 6


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], None]]
) -> None:
    """Run `actions` concurrently in the caller's job group. Wait for all to finish, then raise the first failure."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
