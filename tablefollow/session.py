"""Helpers for building a Spark session and running concurrent jobs in it."""

from collections import deque
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session tuned for these jobs. Omit ``master`` under ``spark-submit``.

    Fair scheduling keeps one table's long catch-up from blocking other tables' polls. Polls build
    the same plans repeatedly, so generated code is cached and call site tracing is disabled.
    """
    builder = SparkSession.builder.appName("tablefollow").config(
        map={
            "spark.scheduler.mode": "FAIR",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **settings,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], object]], max_workers: int = 8
) -> None:
    """Run independent tasks in a thread pool, consuming ``tasks`` lazily to bound the queue.

    The first failure is raised after all submitted tasks have finished.
    """
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = deque()
        for task in tasks:
            futures.append(pool.submit(with_session(task)))
            if len(futures) > 2 * max_workers:
                futures.popleft().result()
        for future in futures:
            future.result()
