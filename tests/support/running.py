"""Concurrent job execution. Query planning dominates runtime on small tables, so this saves minutes."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 6


@contextmanager
def results_of(
    jobs: Iterable[Callable], spark: SparkSession, source_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Run jobs in a thread pool and yield a mapping from each job to a future for its Arrow result table."""
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        yield {
            job: pool.submit(lambda job: job(spark, source_dir).toArrow(), job)
            for job in jobs
        }
    finally:
        pool.shutdown(cancel_futures=True)
