"""Spark session configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has min/max statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds jars to its session, and a class loader per session slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    app_name: str = "shoplake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return use_utc(builder.getOrCreate())


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which the feeds and all derived dates and hours use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
