"""Helpers for inspecting cluster parallelism and submitting independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from threading import Semaphore
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.linksieve.concurrentJobs"

# Set inside a concurrent call to the shared semaphore from which that call holds one permit.
_job_semaphore: ContextVar[Semaphore | None] = ContextVar("turns", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently and return the results in input order.

    An iterative fit leaves executors idle between iterations, and another fit can use that time.
    Each running fit caches its own copy of the training data, so lower the session setting
    ``spark.linksieve.concurrentJobs`` (default 8) if executor storage is limited. Nested calls
    share this limit. The first failure cancels any calls that have not started.
    """
    max_jobs = int(spark.conf.get(CONCURRENT_JOBS_SETTING, "8"))
    parent_semaphore = _job_semaphore.get()
    semaphore = parent_semaphore or Semaphore(max_jobs)

    def run_with_permit(item: Item) -> Result:
        with semaphore:
            _job_semaphore.set(semaphore)
            return func(item)

    pool = ThreadPoolExecutor(max_jobs)
    if parent_semaphore:
        parent_semaphore.release()
    try:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_permit),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
        if parent_semaphore:
            parent_semaphore.acquire()
