"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings tune Spark for the workload and do not affect results.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task write all route partitions concurrently instead of sorting by route first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streams compile the same plans for every micro-batch and exceed the default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources are set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SPARK_CONF | (overrides or {}))
        .getOrCreate()
    )
