"""Concurrent execution of independent Spark jobs, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run each job in a thread and return the results by name. A failure is raised after all jobs have finished.

    The threads inherit the caller's job group and tags, so cancelling by group or tag also cancels these jobs.
    """
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
