"""Spark session setup for the CLI.

Results never depend on these settings; every job also runs on an externally created session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A streaming job reuses the same few hundred generated classes in every micro-batch; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    # Most joins here feed an aggregation, so splitting a skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this type has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults for streaming jobs on any session. Their state grows with the number of devices, so it is kept off-heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_settings_lock = RLock()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the startup and default settings, overridden by ``settings``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    startup_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("relayscope")
        .config(map=startup_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object], defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings``, and any ``defaults`` not already set on the session, to work started inside the block."""
    with _settings_lock:
        original_values = {
            key: spark.conf.get(key, None) for key in (*defaults, *settings)
        }
        overrides = {
            key: value
            for key, value in defaults.items()
            if original_values[key] is None
        } | dict(settings)
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if original_values[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_values[key])
