"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(steps: Iterable[Callable[[], Result]]) -> list[Result]:
    """Run the steps in a thread pool, so executors do not sit idle during one step's small final stages.

    The steps inherit the caller's job group and tags. Waits for all of them to finish, then returns their results in
    input order or raises the exception of the first failed step in that order.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor() as pool:
        # Create one decorator per step: steps that shared a decorator would also share their job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
