"""Incremental readers that return newly appended log lines with their line numbers.

Spark's file sources read each file once, from the start, and do not provide line numbers. This
module splits each file's unread bytes into ranges. The first pass counts the lines in each range, a
running sum gives each range its starting line number, and a second pass reads the lines. This
avoids rereading consumed bytes, splits large files across tasks, and never shuffles the lines.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    least,
    lit,
    make_valid_utf8,
    nvl2,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from devicetrail.filesystem import Location
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.layout import MEBIBYTE, core_count, estimated_bytes
from devicetrail.plans.ordering import CUMULATIVE_FRAME, with_running_totals
from devicetrail.plans.scratch import materialize, materialize_with_metrics

_BYTES_PER_TASK = 128 * MEBIBYTE
_RANGES_PER_TASK = 32
_FILE_LIST_SCHEMA = pa.schema([("source_name", pa.string()), ("size", pa.int64())])


@dataclass(frozen=True)
class UnreadLines:
    """Unread ``lines`` (``file_path``, ``line_no``, ``raw_line``) and each file's end offsets."""

    lines: DataFrame
    reached: DataFrame


def read_log_files(
    spark: SparkSession,
    path: str,
    checkpoints: DataFrame,
    *,
    closed: bool = False,
    min_range_bytes: int = MEBIBYTE // 8,
) -> UnreadLines:
    """Read a file or directory (non-recursively), resuming from ``checkpoints``.

    For each ``source_name``, ``checkpoints`` holds the lines consumed in ``saved_position`` and,
    if known, the bytes consumed in ``read_until``. A final line without a trailing newline may be
    partially written, so it is deferred to the next run unless the files are ``closed``.
    """
    source = Location(spark, path).require()
    fs, _ = source.for_tasks()
    pending_files, metrics = materialize_with_metrics(
        spark.createDataFrame(_list_files(source))
        .join(checkpoints, "source_name", "left")
        .withColumn("saved_position", zeroifnull("saved_position"))
        .withColumn("lines_skipped", nvl2("read_until", "saved_position", lit(0)))
        .withColumn("read_until", zeroifnull("read_until"))
        .filter(col("size") > col("read_until")),
        unread_bytes=zeroifnull(F.sum(col("size") - col("read_until"))),
    )
    num_tasks = max(
        core_count(pending_files), math.ceil(metrics["unread_bytes"] / _BYTES_PER_TASK)
    )
    range_bytes = max(
        min_range_bytes, metrics["unread_bytes"] // (num_tasks * _RANGES_PER_TASK)
    )

    start_offsets = sequence("read_until", col("size") - 1, lit(range_bytes))
    ranges = pending_files.withColumn("start", explode(start_offsets)).withColumn(
        "end", least(col("start") + range_bytes, "size")
    )
    line_counts = ranges.repartition(num_tasks, "source_name", "start").mapInArrow(
        partial(_count_lines, files=fs, closed=closed),
        ranges.withColumn("line_count", col("size")).schema,
    )
    unread_ranges = materialize(
        _align_to_lines(line_counts).filter("last_line_no > saved_position")
    )

    lines = (
        unread_ranges.repartition(num_tasks, "source_name", "start")
        .mapInArrow(
            partial(_read_lines, files=fs), "file_path string, line_no long, raw binary"
        )
        .select("file_path", "line_no", col("raw").cast("string").alias("raw_line"))
        .withColumn("raw_line", make_valid_utf8("raw_line"))
    )
    end_offsets = unread_ranges.groupBy("source_name").agg(
        F.max("last_line_no").alias("saved_position"), F.max("end").alias("read_until")
    )
    return UnreadLines(lines, end_offsets)


def read_line_table(lines: DataFrame, checkpoints: DataFrame) -> UnreadLines:
    """Like ``read_log_files``, for a collector's table keyed by ``file_path`` and ``byte_offset``.

    Line counts per byte block are computed from those two columns. Only blocks with unread lines
    are then numbered, so fully consumed blocks are neither shuffled nor sorted.
    """
    lines_with_block = lines.withColumn(
        "block", struct("file_path", _byte_block(lines).alias("number"))
    )
    file_window = (
        Window.partitionBy("source_name")
        .orderBy("block.number")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    unread_blocks = materialize(
        lines_with_block.groupBy("block")
        .count()
        .withColumn("source_name", col("block.file_path"))
        .withColumn("last_line_no", F.sum("count").over(file_window))
        .join(checkpoints, "source_name", "left")
        .selectExpr(
            "block", "count", "last_line_no", "zeroifnull(saved_position) AS consumed"
        )
        .filter("last_line_no > consumed")
    )
    block_line_no = row_number().over(
        Window.partitionBy("block").orderBy("byte_offset")
    )
    unread_lines = (
        join_lookup(lines_with_block, unread_blocks, "block", "inner", skewed=False)
        .withColumn("line_no", col("last_line_no") - col("count") + block_line_no)
        .filter("line_no > consumed")
    )
    end_offsets = unread_blocks.groupBy(
        col("block.file_path").alias("source_name")
    ).agg(
        F.max("last_line_no").alias("saved_position"),
        lit(None).cast("long").alias("read_until"),
    )
    return UnreadLines(
        unread_lines.select("file_path", "line_no", "raw_line"), end_offsets
    )


def with_file_running_totals(lines: DataFrame, **values: Column) -> DataFrame:
    """Add running totals per file, ordered by byte offset and computed in byte blocks."""
    return with_running_totals(
        lines, ["file_path"], ["byte_offset"], _byte_block(lines), **values
    )


def _byte_block(lines: DataFrame) -> Column:
    """Return each line's block number.

    Block size scales with table size to limit both lines per block and blocks per file.
    """
    block_bytes = min(math.isqrt(estimated_bytes(lines)) * 8 + 1, 32 * MEBIBYTE)
    return floor(col("byte_offset") / block_bytes)


def _list_files(source: Location) -> pa.Table:
    data_files = [
        entry for entry in source.files() if not entry.base_name.startswith(".")
    ]
    file_sizes = [
        {"source_name": entry.path, "size": entry.size} for entry in data_files
    ]
    return pa.Table.from_pylist(file_sizes, _FILE_LIST_SCHEMA)


def _align_to_lines(line_counts: DataFrame) -> DataFrame:
    """Align each range's start to the previous range's last newline and add ``last_line_no``."""
    file_window = Window.partitionBy("source_name").orderBy("end")
    cumulative_lines = F.sum("line_count").over(
        file_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    return line_counts.withColumns(
        {
            "start": coalesce(lag("end").over(file_window), "read_until"),
            "last_line_no": col("lines_skipped") + cumulative_lines,
        }
    )


def _read_byte_ranges(
    batches: Iterator[pa.RecordBatch], files: pyarrow.fs.FileSystem
) -> Iterator[tuple[dict, bytes]]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            length = byte_range["end"] - byte_range["start"]
            with files.open_input_file(byte_range["source_name"]) as file:
                content = file.read_at(length, byte_range["start"])
            if len(content) < length:
                raise OSError(
                    f"{byte_range['source_name']} was shortened while it was being read"
                )
            yield byte_range, content


def _count_lines(
    batches: Iterator[pa.RecordBatch], files: pyarrow.fs.FileSystem, closed: bool
) -> Iterator[pa.RecordBatch]:
    """Count the lines that end in each range and truncate it after the last complete line."""
    counted_ranges = []
    for byte_range, content in _read_byte_ranges(batches, files):
        line_count = content.count(b"\n")
        end = byte_range["start"] + content.rfind(b"\n") + 1
        if closed and end < byte_range["end"] == byte_range["size"]:
            line_count = line_count + 1
            end = byte_range["size"]
        if line_count:
            counted_ranges.append(byte_range | {"end": end, "line_count": line_count})
    if counted_ranges:
        yield pa.RecordBatch.from_pylist(counted_ranges)


def _read_lines(
    batches: Iterator[pa.RecordBatch], files: pyarrow.fs.FileSystem
) -> Iterator[pa.RecordBatch]:
    for byte_range, content in _read_byte_ranges(batches, files):
        lines = pc.split_pattern(
            pa.array([content.removesuffix(b"\n")]), b"\n"
        ).flatten()
        if len(lines) != byte_range["line_count"]:
            raise OSError(
                f"{byte_range['source_name']} was rewritten while it was being read"
            )
        last_line_no = byte_range["last_line_no"]
        unread_count = min(len(lines), last_line_no - byte_range["saved_position"])
        yield pa.record_batch(
            {
                "file_path": pa.repeat(byte_range["source_name"], unread_count),
                "line_no": pa.arange(last_line_no - unread_count + 1, last_line_no + 1),
                "raw": lines[-unread_count:],
            }
        )
