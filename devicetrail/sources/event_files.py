"""Readers for JSON event files. Files are read in parallel, each by a single task."""

import io
import math
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    make_valid_utf8,
    replace,
    substring_index,
    url_decode,
)

from devicetrail.filesystem import Location
from devicetrail.operators.events import explode_buffered_objects, explode_messages
from devicetrail.plans.layout import MEBIBYTE

_BYTES_PER_TASK = 128 * MEBIBYTE


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Read events stored as one JSON array per file, keyed by ``file_name`` and ``event_no``.

    A malformed file yields one row with a null ``event_no`` and its ``unreadable_text``.
    """
    return explode_messages(
        read_whole_files(spark, path), "file_text", on_malformed="keep"
    )


def read_event_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read events stored as concatenated JSON objects, keyed by ``file_name`` and ``event_no``.

    Malformed trailing data yields rows with a null ``event_no`` and its ``unreadable_text``. Files
    are streamed, so they may exceed task memory. If the filesystem is accessible only through
    Spark, each file is loaded into memory instead.
    """
    source = Location(spark, path).require()
    if not source.is_open_to_tasks():
        return explode_objects(read_whole_files(spark, path), "file_text")
    fs, _ = source.for_tasks()
    data_files = [
        entry for entry in source.files() if not entry.base_name.startswith(("_", "."))
    ]
    num_tasks = math.ceil(sum(entry.size for entry in data_files) / _BYTES_PER_TASK)

    def open_text(file_path: str) -> TextIO:
        return io.TextIOWrapper(
            fs.open_input_stream(file_path), "utf-8", "replace", newline=""
        )

    paths = pa.table(
        {"path": pa.array([entry.path for entry in data_files], pa.string())}
    )
    paths_df = (
        spark.createDataFrame(paths)
        .withColumn("file_name", substring_index("path", "/", -1))
        .repartition(max(num_tasks, spark.sparkContext.defaultParallelism), "path")
    )
    return explode_buffered_objects(paths_df, "path", open_text)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into one row per file, with ``file_name`` and ``file_text``."""
    source = Location(spark, path).require()
    encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    files_df = spark.read.text(source.path, wholetext=True).select(
        url_decode(encoded_name).alias("file_name"),
        make_valid_utf8("value").alias("file_text"),
    )
    # Spark silently skips empty files. Add them back so that empty uploads can be reported.
    if empty_file_names := source.empty_files():
        empty_files_df = spark.createDataFrame(
            pa.table({"file_name": empty_file_names})
        )
        return files_df.union(empty_files_df.withColumn("file_text", lit("")))
    return files_df
