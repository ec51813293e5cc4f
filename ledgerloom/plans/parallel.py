"""Run jobs on independent tables in parallel."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


def run_independently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool. Raise any failures as a group once all finish."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    if errors := [error for future in futures if (error := future.exception())]:
        raise BaseExceptionGroup(f"{len(errors)} of {len(futures)} jobs failed", errors)
    return [future.result() for future in futures]
