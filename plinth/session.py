"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Runtime options that the jobs depend on. These can be set on an existing session.
JOB_OPTIONS = {
    # Let AQE handle skewed keys in joins too large to broadcast, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small aggregates are cached to measure their size and should not keep one partition per shuffle task.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Each Arrow batch of pages or documents is copied off-heap several times during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Without this, a single duplicate key would make a page's entire JSON unparseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen produces for wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job generates more classes than the default cache holds, and recompiled classes lose JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries keep every ID in state, which would soon outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    **JOB_OPTIONS,
}

MAX_CONCURRENT_ACTIONS = 16


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with the library's options. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("plinth")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def apply_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply `JOB_OPTIONS` to an existing session without overriding options that are already set."""
    for option, value in JOB_OPTIONS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    return spark


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], object],
    at_once: int = MAX_CONCURRENT_ACTIONS
) -> list:
    """Run independent actions concurrently to use cores that a single job would leave idle.

    Results are returned in input order. Jobs inherit the caller's job group and scheduler pool.
    On failure, actions that have not started are cancelled.
    """
    with ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
