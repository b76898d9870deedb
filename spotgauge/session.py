"""Spark session setup for the CLI and tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A boosting round generates more classes than the default cache size of 100, which would force full recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the `spark-submit` setting applies."""
    builder = SparkSession.builder.appName("spotgauge").config(
        map={**_DEFAULT_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Derive a session from `spark` tuned for many short queries of known size.

    These would otherwise spend half their time in planning. The config is isolated from concurrent jobs in `spark`.
    """
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        # A small broadcast table may come from a long scan, which would count against the timeout.
        "spark.sql.broadcastTimeout": "-1",
    }
    for key, value in (inherited | overrides).items():
        session.conf.set(key, value)
    return session


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Set session options within a `with` block and restore the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
