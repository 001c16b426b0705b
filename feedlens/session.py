"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A streaming job's outputs need over the default 100 entries, or every batch recompiles them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "feedlens", master: str | None = None
) -> SparkSession:
    """Return a session in UTC. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the default parallelism, or the configured shuffle partition count if higher.

    Use for shuffles followed by row expansion, which Spark would size by their small input.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
