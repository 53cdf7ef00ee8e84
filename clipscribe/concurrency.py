"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K, T = TypeVar("K"), TypeVar("T")


def run_concurrently(
    spark: SparkSession, names: Iterable[K], action: Callable[[K], T]
) -> dict[K, T]:
    """Run ``action`` concurrently for each name, so straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group and tags. All actions finish before any error is raised.
    """
    names = list(names)
    if len(names) < 2:
        return {name: action(name) for name in names}
    with ThreadPoolExecutor(len(names)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
    return {name: future.result() for name, future in zip(names, futures)}
