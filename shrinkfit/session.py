"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affect results. STARTUP_SETTINGS can only be set when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state grows with the data, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_CONCURRENT_JOBS = 6
_MIN_ROWS_TO_SATURATE_CORE = 1_000_000

_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying each recommended setting not already set by `settings` or the cluster config."""
    builder = SparkSession.builder.appName("shrinkfit").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for name, value in RECOMMENDED_SETTINGS.items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Contexts may overlap across threads; the last to exit restores the original."""
    with _overrides_lock:
        ref_count, original_value = _overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop((spark, name))
            if ref_count > 1:
                _overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files after each query in this context, since they can be far larger than the input."""
    return with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that short Spark jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately so it gets its own copy of the caller's job group and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def saturates_cluster(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a single job over `n_rows` rows is large enough to keep every core busy."""
    return n_rows >= _MIN_ROWS_TO_SATURATE_CORE * spark.sparkContext.defaultParallelism


def map_jobs(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    n_rows: int,
) -> list[Result]:
    """Like `map_concurrently`, but run large jobs sequentially, since concurrency would only increase disk usage."""
    return (
        list(map(job, items))
        if saturates_cluster(spark, n_rows)
        else map_concurrently(spark, job, items)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
