"""SparkSession setup for the CLI and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One workspace or user can account for a third of all events. Split skewed partitions in
    # dimension joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many similar plans across batches. A larger cache lets them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_spark(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    """
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("answergauge").config(map=config).getOrCreate()


def run_in_parallel(*actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in input order. Each action inherits the caller's job group and scheduler pool.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
