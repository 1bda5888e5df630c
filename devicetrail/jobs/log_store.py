"""Output store for the log jobs, with exactly-once writes per run."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    zeroifnull,
)

from devicetrail.filesystem import Location, publishing
from devicetrail.functions.text import equals_ignoring_case
from devicetrail.jobs.lease import exclusive
from devicetrail.operators.lookup import has_lookup_error
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize, scratch_scope
from devicetrail.sinks.envelopes import (
    ENVELOPE_SCHEMA,
    LOOKUP_FAILED,
    RECORDS,
    REJECTED,
    with_payload_fields,
)
from devicetrail.sinks.files import write_routes
from devicetrail.sinks.tables import AppendTable, SnapshotTable, read_folders

# Progress is tracked separately per source kind because index and file names can collide.
INDEXES, FILES = "indexes", "files"

# For an index: the maximum index time written and the maximum index time scanned.
# For a file: the number of lines and bytes consumed.
PROGRESS_SCHEMA = "source_name string, saved_position bigint, read_until bigint"


@dataclass(frozen=True)
class Revision:
    """Replacement ``rows``, tagged with ``run_no``, that fully overwrite the given earlier runs."""

    run_numbers: Sequence[int]
    rows: DataFrame


@dataclass(frozen=True)
class RunOutput:
    """A run's routed envelopes, a function that computes its progress from its accepted and
    rejected records, and any revisions to ``RECORDS`` or ``REJECTED``."""

    envelopes: DataFrame
    reached: Callable[[DataFrame, DataFrame], DataFrame]
    revised: Mapping[str, Revision] = field(default_factory=dict)


class LogStore:
    """The ``records``, ``rejected`` and ``progress`` tables, each partitioned by run.

    Output and progress cannot be committed atomically, so a run first stages its output and final
    positions under ``runs`` with a single rename. It then moves the output into the tables and
    upserts the progress. If it is interrupted, the next run finishes the commit, regardless of any
    new input. Partitions superseded by a run are also retained under ``runs``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, path)
        self.records = AppendTable(self.location / RECORDS, ENVELOPE_SCHEMA, "run_no")
        self.rejected = AppendTable(self.location / REJECTED, ENVELOPE_SCHEMA, "run_no")
        self.progress = {
            kind: SnapshotTable(
                self.location / "progress" / kind, PROGRESS_SCHEMA, "run_no", math.inf
            )
            for kind in (INDEXES, FILES)
        }
        self._runs = AppendTable(self.location / "runs", PROGRESS_SCHEMA, "run_no")

    def exists(self) -> bool:
        return self.records.location.exists()

    def create(self, progress: DataFrame | None = None) -> Self:
        """Initialize an empty store, optionally seeded with ``progress`` from another tool."""
        if progress is not None:
            for table in self.progress.values():
                table.write(
                    0, progress.withColumn("read_until", lit(None).cast("bigint"))
                )
        self.records.location.make_folder()
        return self

    def records_with_progress(self, kind: str) -> DataFrame:
        """Return the records with their origin's current saved position as ``new_position``."""
        positions = self.progress[kind].read().select("source_name", "saved_position")
        return join_lookup(
            self.records.read(), positions.toDF("origin", "new_position"), "origin"
        )

    def has_unfinished_run(self) -> bool:
        """Return whether a run has written its output but not saved its progress."""
        return self._runs.last_number() > max(
            table.last_number() for table in self.progress.values()
        )

    def run(
        self,
        kind: str,
        build_output: Callable[[DataFrame], RunOutput],
        run_no: int | None = None,
    ) -> int:
        """Call ``build_output`` on the ``INDEXES`` or ``FILES`` progress and commit the result.

        Returns the run number. A scheduler can supply its own increasing run numbers, which makes
        retries idempotent: reusing a number only completes that run.
        """
        with exclusive(self.location), scratch_scope(self.location.spark):
            last_run_no = self._runs.last_number()
            if self.has_unfinished_run():
                self._complete(last_run_no)
            run_no = last_run_no + 1 if run_no is None else run_no
            if run_no > last_run_no:
                self._write(run_no, kind, build_output(self.progress[kind].read()))
                self._complete(run_no)
            elif run_no not in self._runs.numbers():
                raise ValueError(f"run {run_no} cannot follow run {last_run_no}")
            return run_no

    def retry(
        self,
        kind: str,
        sourcetype: str,
        apply_lookup: Callable[[DataFrame], DataFrame],
        build_envelopes: Callable[[DataFrame], DataFrame],
        run_no: int | None = None,
    ) -> int:
        """Move rejected lines whose lookup now succeeds to ``records`` in a single run.

        ``apply_lookup`` enriches their envelopes, which include ``raw_line``. Progress is unchanged.
        """
        self.records.location.require()

        def build_output(progress: DataFrame) -> RunOutput:
            failed = with_payload_fields(
                self.rejected.read_numbered(), "reason", "raw_line"
            ).filter(
                (col("sourcetype") == sourcetype) & (col("reason") == LOOKUP_FAILED)
            )
            recovered = materialize(apply_lookup(failed).filter(~has_lookup_error()))
            revisions = {REJECTED: self.rejected_without(recovered)}
            return RunOutput(
                build_envelopes(recovered), lambda *_: progress.limit(0), revisions
            )

        return self.run(kind, build_output, run_no)

    def rejected_without(self, recovered: DataFrame) -> Revision:
        """Build a revision that deletes these rows from ``rejected``. They must have ``run_no``."""
        (run_numbers,) = recovered.agg(collect_set("run_no")).first()
        rejected = self.rejected.read_numbered().filter(col("run_no").isin(run_numbers))
        remaining = rejected.join(
            recovered, ["sourcetype", "origin", "payload"], "left_anti"
        )
        return Revision(run_numbers, remaining.select(rejected.columns))

    def save_progress(self, run_no: int) -> None:
        """Upsert a run's positions. Positions never decrease, and other sources are unaffected."""
        run_dir = self._runs.folder(run_no)
        (kind,) = self.progress.keys() & run_dir.names()
        merged_progress = (
            read_folders(run_dir.spark, PROGRESS_SCHEMA, [run_dir / kind])
            .union(self.progress[kind].read())
            .groupBy("source_name")
            .agg(
                zeroifnull(F.max("saved_position")).alias("saved_position"),
                F.max("read_until").alias("read_until"),
            )
        )
        self.progress[kind].write(run_no, merged_progress)

    def _write(self, run_no: int, kind: str, output: RunOutput) -> None:
        with publishing(self._runs.folder(run_no)) as staging:
            routes = (RECORDS, REJECTED)
            write_routes(output.envelopes, staging, routes)
            staged_dfs = (
                read_folders(staging.spark, ENVELOPE_SCHEMA, [staging / route])
                for route in routes
            )
            output.reached(*staged_dfs).write.parquet((staging / kind).path)
            for route, revision in output.revised.items():
                revised_dir = staging / "revised" / route
                revision.rows.write.partitionBy("run_no").parquet(revised_dir.path)
                for revised_run_no in revision.run_numbers:
                    (revised_dir / f"run_no={revised_run_no}").make_folder()

    def _complete(self, run_no: int) -> None:
        run_dir = self._runs.folder(run_no)
        for route, table in ((REJECTED, self.rejected), (RECORDS, self.records)):
            if (staged_dir := run_dir / route).exists():
                staged_dir.move_to(table.folder(run_no))
            for partition in map(
                table.folder, (run_dir / "revised" / route).numbers("run_no")
            ):
                if partition.exists():
                    partition.move_to(run_dir / "superseded" / route / partition.name)
                (run_dir / "revised" / route / partition.name).move_to(partition)
        self.save_progress(run_no)


def summarize_records(records: DataFrame) -> DataFrame:
    """Count records, distinct hosts and mobile records by sourcetype, source and form factor."""
    return (
        with_payload_fields(records, "form_factor", "is_mobile")
        .groupBy("sourcetype", col("source").alias("envelope_source"), "form_factor")
        .agg(
            count("*").alias("record_count"),
            count_distinct("host").alias("host_count"),
            count_if(equals_ignoring_case("is_mobile", "true")).alias("mobile_count"),
        )
    )
