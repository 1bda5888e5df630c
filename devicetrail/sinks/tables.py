"""Tables with idempotent writes per batch or run.

Each write is committed with a single rename to a directory named after the batch number. A batch
that is replayed after an interruption skips the write if its directory already exists.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    struct,
    substring_index,
    translate,
    unix_seconds,
)
from pyspark.sql.types import StructType

from devicetrail.filesystem import Location, PrivateLocation, drafting
from devicetrail.functions.times import interval_start
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize_with_metrics


def read_folders(
    spark: SparkSession,
    schema: str | StructType,
    folders: Iterable[Location],
    **options,
) -> DataFrame:
    """Read zero or more directories, as Parquet unless ``options`` sets another format."""
    if paths := [folder.path for folder in folders]:
        return spark.read.format("parquet").schema(schema).load(paths, **options)
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    )
    return spark.range(0).select(*null_cols).limit(0)


class AppendTable:
    """An append-only table of ``<counter>=N`` partitions, compatible with any reader of its format.

    ``options`` are passed to the Spark reader and writer. ``format`` defaults to Parquet.
    """

    def __init__(
        self,
        location: Location,
        schema: str | StructType,
        counter: str = "batch_no",
        **options,
    ):
        self.location = location
        self.schema = _to_struct_type(schema)
        self._counter = counter
        self._options = {"format": "parquet"} | options

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        committed = self.location.numbers(self._counter)
        return [
            batch_no for batch_no in committed if before is None or batch_no < before
        ]

    def last_number(self) -> int:
        """Return the highest committed batch number, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def folder(self, batch_no: int) -> Location:
        return self.location / f"{self._counter}={batch_no}"

    def folders(self, before: int | None = None) -> list[Location]:
        """List the table's directories, optionally as they were prior to batch ``before``."""
        return [self.folder(batch_no) for batch_no in self.numbers(before)]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was prior to batch ``before``."""
        return read_folders(
            self.location.spark, self.schema, self.folders(before), **self._options
        )

    def read_numbered(self) -> DataFrame:
        """Read all batches, including the batch number column."""
        read_schema = StructType(list(self.schema)).add(self._counter, "integer")
        root_dirs = [self.location] if self.numbers() else []
        return read_folders(
            self.location.spark, read_schema, root_dirs, **self._options
        )

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch projected to the table's columns, unless it is already committed."""
        if not self.folder(batch_no).exists():
            with drafting(self.location) as staging_dir:
                self.write_files(df, staging_dir)
                self.publish(batch_no, staging_dir)

    def write_files(self, df: DataFrame, staging_dir: Location) -> None:
        """Write rows to a staging directory in the table's format, without committing them."""
        df.select(*self.schema.names).write.save(staging_dir.path, **self._options)

    def publish(self, batch_no: int, files: Location) -> None:
        """Commit a directory of staged files as a batch of this table."""
        files.move_to(self.folder(batch_no))


class SnapshotTable(AppendTable):
    """A table that each batch overwrites. Readers of its directory see only the current snapshot.

    Older snapshots move to ``_superseded``. Of the snapshots written by the current run, only the
    latest ``versions_kept`` are retained. Snapshots from previous runs are never deleted.
    """

    def __init__(
        self,
        location: Location,
        schema: str | StructType,
        counter: str = "batch_no",
        versions_kept: float = 3,
    ):
        super().__init__(location, schema, counter)
        self._current = AppendTable(location, self.schema, counter)
        self._superseded = AppendTable(location / "_superseded", self.schema, counter)
        self._versions_kept = versions_kept
        self._own_versions: dict[int, PrivateLocation] = {}

    def numbers(self, before: int | None = None) -> list[int]:
        return self._superseded.numbers(before) + self._current.numbers(before)

    def folder(self, batch_no: int) -> Location:
        superseded = self._superseded.folder(batch_no)
        return superseded if superseded.exists() else self._current.folder(batch_no)

    def folders(self, before: int | None = None) -> list[Location]:
        return [self.folder(batch_no) for batch_no in self.numbers(before)[-1:]]

    def read_numbered(self) -> DataFrame:
        return self._superseded.read_numbered().union(self._current.read_numbered())

    def publish(self, batch_no: int, files: Location) -> None:
        owned = self._own_versions
        for old_no in self._current.numbers():
            archived = owned.get(old_no, self._current.folder(old_no)).move_to(
                self._superseded.folder(old_no)
            )
            if old_no in owned:
                owned[old_no] = archived
        if isinstance(
            snapshot := files.move_to(self._current.folder(batch_no)), PrivateLocation
        ):
            owned[batch_no] = snapshot
        if len(owned) > self._versions_kept:
            owned.pop(min(owned)).remove()


def write_batch_to_tables(
    output_dir: Location, batch_no: int, dfs_by_table: Mapping[AppendTable, DataFrame]
) -> None:
    """Write one batch to multiple tables in ``output_dir`` that must stay consistent.

    All files are staged before any table is committed. A replay commits the remaining staged
    files instead of recomputing them, since the catalog may have changed in the meantime.
    """
    pending_dir = output_dir / "_pending" / str(batch_no)
    if not pending_dir.exists() and not all(
        table.folder(batch_no).exists() for table in dfs_by_table
    ):
        with drafting(output_dir) as staging_dir:
            for table, df in dfs_by_table.items():
                table.write_files(df, staging_dir / table.location.name)
            pending_dir = staging_dir.move_to(pending_dir)
    for table in dfs_by_table:
        if (staged_files := pending_dir / table.location.name).exists():
            table.publish(batch_no, staged_files)
    if isinstance(pending_dir, PrivateLocation):
        pending_dir.remove()


class TimePartitionedTable:
    """A table partitioned by time period, so that a batch touches only the affected partitions.

    Each partition is a table of type ``kind``, named after its period's start in epoch seconds.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        kind: type[AppendTable],
        time_column: str,
        period_seconds: int,
    ):
        if period_seconds <= 0:
            raise ValueError("a period must last at least a second")
        self.location = location
        self.schema = _to_struct_type(schema)
        self.period_seconds = period_seconds
        self._kind = kind
        self._time_column = time_column
        self._period_name = f"period_{period_seconds}s"
        self._parts: dict[int, AppendTable] = {}
        visible_names = (
            name for name in location.names() if not name.startswith(("_", "."))
        )
        if any(not name.startswith(f"{self._period_name}=") for name in visible_names):
            raise ValueError(
                f"{location.path} is not cut into periods of {period_seconds} seconds"
            )

    def period(self) -> Column:
        """Return the partition expression: the start of a row's period in epoch seconds."""
        return unix_seconds(interval_start(self._time_column, self.period_seconds))

    def periods(self) -> list[int]:
        """List the periods that have a partition in the table."""
        return self.location.numbers(self._period_name)

    def periods_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct periods in ``df``, in ascending order."""
        return sorted(
            period for (period,) in df.select(self.period()).distinct().collect()
        )

    def last_number(self) -> int:
        """Return the highest batch number committed to any partition, or 0 if there is none."""
        return max(
            (self._part(period).last_number() for period in self.periods()), default=0
        )

    def read(
        self, periods: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``periods`` (default: all), optionally as they were prior to batch ``before``."""
        partitions = map(self._part, self.periods() if periods is None else periods)
        folders = (
            folder for partition in partitions for folder in partition.folders(before)
        )
        return read_folders(self.location.spark, self.schema, folders)

    def read_batch(self, batch_no: int, periods: Iterable[int]) -> DataFrame:
        """Read the rows that one batch wrote to the given periods."""
        folders = (self._part(period).folder(batch_no) for period in periods)
        return read_folders(self.location.spark, self.schema, folders)

    def write(
        self, batch_no: int, df: DataFrame, periods: Iterable[int] = ()
    ) -> list[int]:
        """Write a batch to each period in ``df``, and to ``periods`` even if they have no rows.

        Returns the sorted union of both sets of periods.
        """
        with drafting(self.location) as staging_dir:
            self._write_files(df, staging_dir)
            periods = sorted({*periods, *staging_dir.numbers(self._period_name)})
            for period in periods:
                partition, files = (
                    self._part(period),
                    staging_dir / f"{self._period_name}={period}",
                )
                if not partition.folder(batch_no).exists():
                    files.make_folder()
                    partition.publish(batch_no, files)
        return periods

    def _write_files(self, df: DataFrame, staging_dir: Location) -> None:
        columns = (*self.schema.names, self.period().alias(self._period_name))
        df.select(*columns).write.partitionBy(self._period_name).parquet(
            staging_dir.path
        )

    def _part(self, period: int) -> AppendTable:
        if period not in self._parts:
            partition_dir = self.location / f"{self._period_name}={period}"
            self._parts[period] = self._kind(partition_dir, self.schema)
        return self._parts[period]


class CopyOnWriteTable(TimePartitionedTable):
    """A plain Parquet table in which a batch rewrites only the files that contain changed rows.

    A batch first commits its new files, and the names of the files they replace, to
    ``_revisions`` with a single rename. A replay reuses that revision and only completes the file
    swap. Replaced files are archived there too, unless the current run wrote them.
    """

    def __init__(
        self, location: Location, schema: str, time_column: str, period_seconds: int
    ):
        super().__init__(location, schema, AppendTable, time_column, period_seconds)
        self._own_folders: dict[tuple[str, str], PrivateLocation] = {}

    def read_with_files(self, periods: Iterable[int]) -> DataFrame:
        """Read the given periods, adding a ``file`` column with each row's source file."""
        df = self.read(periods)
        path = col("_metadata.file_path") if df.inputFiles() else lit("")
        return df.withColumn(
            "file", translate(substring_index(path, "/", -3), "/", ",")
        )

    def revise(
        self, batch_no: int, stale_df: DataFrame, key_cols: Sequence[str], df: DataFrame
    ) -> None:
        """Delete all rows that match ``stale_df`` on ``key_cols`` and insert ``df``.

        ``stale_df`` must come from ``read_with_files`` and include every row for each of its keys.
        """
        revision = self.location / "_revisions" / str(batch_no)
        if not revision.exists():
            with drafting(self.location) as staging_dir:
                self._draft(staging_dir, stale_df, struct(*key_cols).alias("_key"), df)
                revision = staging_dir.move_to(revision)

        for name in (revision / "replaced").names():
            period, batch, file = name.split(",")
            if owned_dir := self._own_folders.get((period, batch)):
                (owned_dir / file).remove()
            elif (replaced_file := self.location / period / batch / file).exists():
                replaced_file.move_to(revision / "replaced" / name / file)
        for period in (revision / "new").numbers(self._period_name):
            partition = self._part(period)
            batch_dir = (revision / "new" / partition.location.name).move_to(
                partition.folder(batch_no)
            )
            if isinstance(batch_dir, PrivateLocation):
                self._own_folders[partition.location.name, batch_dir.name] = batch_dir

    def _draft(
        self, staging_dir: Location, stale_df: DataFrame, key: Column, df: DataFrame
    ) -> None:
        df = df.select(*self.schema.names)
        if self.periods():
            stale_df, metrics = materialize_with_metrics(
                stale_df.select(key, "file").distinct(), files=collect_set("file")
            )
            files = (
                self.location / name.replace(",", "/") for name in metrics["files"]
            )
            affected_df = read_folders(staging_dir.spark, self.schema, files).select(
                "*", key
            )
            unchanged_df = join_lookup(
                affected_df, stale_df.select("_key"), "_key", "left_anti"
            )
            df = df.unionByName(unchanged_df.drop("_key"))
            for name in metrics["files"]:
                (staging_dir / "replaced" / name).make_folder()
        self._write_files(df, staging_dir / "new")


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
