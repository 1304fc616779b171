"""Spark session creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These can only be set before Spark starts.
STARTUP_SETTINGS = {
    # Above 2000 partitions Spark otherwise reports average block sizes, which hides data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # A single build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of each expression makes plans slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SKEW_JOIN_SETTINGS = {
    # Split a skewed join key across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so a skewed partition's size understates its cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

_settings_lock = threading.RLock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. The tuning affects performance only, not results."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    configure_skew_join(spark)
    return spark


def configure_skew_join(spark: SparkSession) -> None:
    """Apply ``SKEW_JOIN_SETTINGS`` without overriding values set by the cluster or the caller."""
    for key, value in SKEW_JOIN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting within a ``with`` block. A lock serializes concurrent callers."""
    with _settings_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)
