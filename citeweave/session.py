"""SparkSession setup and utilities. Library functions use the session passed by the caller."""

import contextvars
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs reuse the same few dozen generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description at every AQE step, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression slows down planning in loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName("citeweave")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(
    spark: SparkSession, n_rows: int, rows_per_partition: int
) -> int:
    """Return the shuffle partition count, increased if needed to stay within the row limit."""
    return max(get_shuffle_partitions(spark), -(-n_rows // rows_per_partition))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_thread_target(action))
            for action in actions
        ]
    return [future.result() for future in futures]
