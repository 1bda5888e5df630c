"""Intermediate tables, written to the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from devicetrail.filesystem import Location, PrivateLocation
from devicetrail.functions.expressions import alias_columns

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[PrivateLocation | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir():
        return Location(spark, folder)
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="devicetrail-"))
    return Location(spark, context.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, purpose: str) -> PrivateLocation:
    """Return a new scratch path in the shared folder.

    It is removed when the enclosing ``scratch_scope`` exits or, outside one, at application exit.
    """
    if scope := _scope.get():
        return scope.private_child(purpose)
    parent_folder = get_shared_folder(spark).private_child("devicetrail")
    parent_folder.make_folder()
    parent_folder.remove_at_exit()
    return parent_folder.private_child(purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove a block's intermediate tables on exit, so they don't accumulate in long runs."""
    folder = get_shared_folder(spark).private_child("devicetrail")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch Parquet table and read them back, so they are computed once.

    This truncates the lineage like ``checkpoint``, but downstream steps still get column pruning
    and accurate size statistics.
    """
    path = new_scratch_folder(rows.sparkSession, "table").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and return them with the named aggregates computed over them."""
    # An Observation would avoid the second job, but once a Spark 4.1 session has used one, it can
    # no longer send fitted models to the executors.
    table = materialize(rows)
    return table, table.agg(*alias_columns(**aggregates)).first().asDict()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for reuse within a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
