"""Spark session factory for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in UTC. If omitted, ``master`` comes from ``spark-submit`` or Spark's defaults."""
    builder = SparkSession.builder.appName("assaylake").config(
        "spark.sql.session.timeZone", "UTC"
    )
    # Recording the Python call site of every column expression makes plans several times slower to build.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    builder = builder.config("spark.ui.enabled", "false").config(
        map=dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
