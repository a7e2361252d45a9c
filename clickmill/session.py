"""Helpers to build a SparkSession and to read or temporarily override its settings."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_settings_lock = threading.RLock()

# Performance-only settings. Streaming queries use them too, unless their session overrides them.
TUNING_SETTINGS = {
    # The JVM does not JIT-compile larger methods, and a stage with dozens of parsed columns would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark's default Parquet timestamp type has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Batches are cached only while being written, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def build_session(
    app_name: str = "clickmill",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for the jobs. No job depends on these settings, so any other session works too."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A single batch can exceed the default of 100 cached classes, which would force recompiling them all.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(options or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, TUNING_SETTINGS)
    return spark


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `values` as overrides. The catalog is shared; temp views and setting changes are not."""
    session = spark.newSession()
    for key, value in (
        dict(spark.conf.getAll.items() - session.conf.getAll.items()) | dict(values)
    ).items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to the core count in local mode."""
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def filter_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `values` that are not already set on the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


def apply_default_settings(spark: SparkSession, values: Mapping[str, str]) -> None:
    """Apply the settings that are not already set. They are never reverted, because DataFrames evaluate lazily."""
    for key, value in filter_unset_settings(spark, values).items():
        spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a `with` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def exclusive_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Like `settings`, but holds a lock. Use for short blocks on a session shared between threads."""
    with _settings_lock, settings(spark, values):
        yield
