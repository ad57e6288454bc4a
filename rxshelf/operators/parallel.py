"""Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, names: Iterable[Name], job: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run `job(name)` for all names concurrently. Raises the first failure after all jobs finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the given jobs concurrently. Raises the first failure after all jobs finish."""
    return list(
        map_concurrently(spark, range(len(jobs)), lambda index: jobs[index]()).values()
    )
