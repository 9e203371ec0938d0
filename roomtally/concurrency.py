"""Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, inheriting the caller's job group.

    On failure, running actions finish, pending ones are cancelled, and the error is re-raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each action needs its own copy of the thread-local properties, as Spark mutates them.
        calls = [(inheritable_thread_target(spark)(action), item) for item in items]
        return list(pool.map(lambda call: call[0](call[1]), calls))
