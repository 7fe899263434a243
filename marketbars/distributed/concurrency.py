"""Submit independent Spark jobs concurrently to make use of idle executors."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Apply ``func`` to each item in its own thread, within the caller's job group."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        # Wrapping per item gives each thread its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
