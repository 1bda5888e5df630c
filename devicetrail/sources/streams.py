"""Streaming sources for Parquet tables and text lines."""

import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from devicetrail.filesystem import Location
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize
from devicetrail.sources.tables import SCHEMAS, table_path

# Maximum files per micro-batch, which limits the batch size when processing a backlog.
FILES_PER_BATCH = 1_000

_IDS_PER_BATCH = 1 << 36


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the named schema in ``SCHEMAS``."""
    return _load(
        spark.readStream.schema(SCHEMAS[schema_name]),
        spark,
        path,
        "parquet",
        files_per_batch,
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one table from a data directory."""
    return stream_parquet(spark, table_path(data_dir, name), name)


def stream_lines(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw message lines from a directory of text files or from ``socket://host:port``.

    For files, ``received_at`` is the file modification time. A socket cannot replay lines after a
    restart, so use it only for testing. Use ``with_message_ids`` to assign IDs in each batch.
    """
    url = urlsplit(source)
    if url.scheme == "socket":
        options = {"host": url.hostname, "port": url.port, "includeTimestamp": True}
        lines = spark.readStream.load(format="socket", **options)
        received_at = col("timestamp")
        origin = lit(source)
    else:
        lines = _load(spark.readStream, spark, source, "text", files_per_batch)
        received_at = col("_metadata.file_modification_time")
        origin = struct("_metadata.file_path", "_metadata.file_block_start")
    return lines.select(
        received_at.alias("received_at"),
        col("value").alias("message_text"),
        origin.alias("line_origin"),
    )


def with_message_ids(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Assign message IDs that increase in read order and are deterministic across replays.

    A batch that already has ``message_id`` is returned unchanged. Lines are numbered within their
    partition; only the line counts per file split are shuffled, to compute each split's ID offset.
    """
    if "message_id" in batch_df.columns:
        return batch_df
    split = struct("line_origin", spark_partition_id())
    lines = batch_df.withColumns(
        {"split": split, "read_as": monotonically_increasing_id()}
    )
    last_id = batch_id * _IDS_PER_BATCH + F.sum("line_count").over(
        Window.orderBy("split")
    )
    split_offsets = materialize(
        lines.groupBy("split")
        .agg(count("*").alias("line_count"), F.max("read_as").alias("last_read"))
        .select("split", (last_id - col("last_read")).alias("shift"))
    )
    message_id = (col("read_as") + col("shift")).alias("message_id")
    lines_with_offsets = join_lookup(lines, split_offsets, "split", skewed=False)
    return lines_with_offsets.select(message_id, "received_at", "message_text")


def _load(
    reader: DataStreamReader,
    spark: SparkSession,
    path: str,
    file_format: str,
    files_per_batch: int,
) -> DataFrame:
    source = Location(spark, path).require()
    if source.is_file():
        # Spark streams only directories and globs, so match a single file with a glob.
        source = source.parent / f"{{{re.escape(source.name)}}}"
    return reader.load(source.path, file_format, maxFilesPerTrigger=files_per_batch)
