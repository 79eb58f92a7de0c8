"""Spark session setup and the default configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Maximum IN list size for Parquet page skipping; longer lists are pushed down as a range filter.
IN_FILTER_PUSHDOWN_THRESHOLD = 50

# Jobs apply these to whichever session they are given.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(IN_FILTER_PUSHDOWN_THRESHOLD),
    # Streaming state is never evicted, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# These take effect only if they are set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2000 partitions Spark would otherwise average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Avoid recompiling the plans that streaming queries and loops run repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the caller."""
    merged_settings = {**STARTUP_SETTINGS, **RUNTIME_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("offerloom")
        .config(map=merged_settings)
        .getOrCreate()
    )


def apply_defaults(
    spark: SparkSession, settings: Mapping[str, str] = RUNTIME_SETTINGS
) -> list[str]:
    """Apply any ``settings`` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like :func:`apply_defaults`, but unset the applied settings on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
