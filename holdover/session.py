"""Recommended SparkSession configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Snapshots are read as lists of files. Cap listing parallelism to avoid one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording a call site costs several round trips to the JVM for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "holdover") -> SparkSession.Builder:
    """Return a builder with :data:`DEFAULTS` applied. Later calls to ``config`` override them."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULTS)
