"""Spark session setup, and the settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "wardlake",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache all code generated for a micro-batch, so that the next batch doesn't recompile it.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Performance settings that can be changed at runtime.
JOB_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, which a stage that uses all stay columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With ICU, the first lower() call on each executor spends seconds building a title-case lookup table.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Run existence checks in one job instead of several that scan increasing numbers of partitions.
    "spark.sql.limit.initialNumPartitions": "64",
    # Write accepted and quarantined rows concurrently to avoid sorting by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

PARTITIONS_PER_CORE = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the library defaults."""
    spark = SparkSession.builder.config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    ).getOrCreate()
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` and, on a cluster, a shuffle partition count, without overriding explicit settings."""
    settings = dict(JOB_SETTINGS)
    if not is_local(spark):
        num_partitions = max(
            200, PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    for name, value in get_unset_settings(spark, settings).items():
        spark.conf.set(name, value)


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
