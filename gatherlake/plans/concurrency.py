"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_jobs(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    concurrent: bool = True,
) -> list[Result]:
    """Apply ``job`` to every item. Exceptions are raised only after all running jobs finish."""
    if not concurrent or len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        # Wrap once per item: each thread needs its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
