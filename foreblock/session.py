"""Spark session creation and configuration helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

ROWS_PER_SHARD_KEY = "spark.foreblock.rowsPerShard"
RATINGS_PER_SHARD_KEY = "spark.foreblock.ratingsPerShard"
VECTORS_PER_BLOCK_KEY = "spark.foreblock.vectorsPerBlock"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}
_UNSORTED_WRITES: dict[SparkSession, list[ExitStack]] = {}
_UNSORTED_WRITES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("foreblock").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_shard(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task. Skewed keys above this limit are split."""
    return int(spark.conf.get(ROWS_PER_SHARD_KEY, "250000"))


def vectors_per_block(spark: SparkSession, k: int) -> int:
    """Return the number of subnet vectors a task holds in memory during a top-``k`` search."""
    return max(k, int(spark.conf.get(VECTORS_PER_BLOCK_KEY, str(max(131_072, 64 * k)))))


def ratings_per_shard(spark: SparkSession) -> int:
    """Return the maximum ratings a task fits at once (16 bytes each, packed). Defaults to the row limit, if set."""
    return int(
        spark.conf.get(
            RATINGS_PER_SHARD_KEY, spark.conf.get(ROWS_PER_SHARD_KEY, "2000000")
        )
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, where shuffle size underestimates the work."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply runtime settings to the session and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so tasks that write to only a few partitions skip the sort by partition key.

    Row order is preserved. Contexts may overlap across threads; the last to exit restores the session settings.
    """
    with _UNSORTED_WRITES_LOCK:
        exit_stack = ExitStack()
        exit_stack.enter_context(temporary_settings(spark, _UNSORTED_WRITE_SETTINGS))
        _UNSORTED_WRITES.setdefault(spark, []).append(exit_stack)
    try:
        yield
    finally:
        with _UNSORTED_WRITES_LOCK:
            _UNSORTED_WRITES[spark].pop().close()
            if not _UNSORTED_WRITES[spark]:
                del _UNSORTED_WRITES[spark]
