"""Versioned catalog storage that supports appends and updates alongside concurrent reads."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from devicetrail.filesystem import Location, publishing
from devicetrail.sinks.tables import AppendTable
from devicetrail.sources.tables import SCHEMAS, read_parquet


class CatalogStore:
    """A catalog partitioned as ``version=V/addition=A``. The highest version is current.

    New agents are appended as additions 1, 2 and so on, without rewriting existing rows.
    Updating existing rows requires a new version. Both operations are atomic. If two writers
    start the same operation from the same state, the second fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, path)

    def exists(self) -> bool:
        return self._version() > 0

    def start_from(self, catalog: DataFrame) -> Self:
        """Initialize the store with a copy of ``catalog``, unless it already exists."""
        if not self.exists():
            self._publish(1, catalog)
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the current catalog, unaffected by later writes."""
        return self.read_with_additions().drop("addition")

    def read_versioned(self) -> tuple[int, DataFrame]:
        """Return the current version number and a snapshot of that same version."""
        version = self._version()
        return version, self._additions(version).read()

    def read_with_additions(self) -> DataFrame:
        """Return the catalog with each row's ``addition`` number; 0 for the version's base rows."""
        return self._additions().read_numbered()

    def add(self, get_new_rows: Callable[[DataFrame], DataFrame | None]) -> None:
        """Call ``get_new_rows`` on the current catalog and append the rows it returns, if any."""
        additions = self._additions()
        next_addition = additions.last_number() + 1
        if (new_rows := get_new_rows(additions.read(before=next_addition))) is not None:
            with publishing(additions.folder(next_addition)) as staging:
                new_rows.select(*additions.schema.names).write.parquet(staging.path)

    def replace(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the catalog, then publish and return it as the next version."""
        version = self._version() + 1
        updated_catalog = transform(self.read())
        self._publish(version, updated_catalog)
        return updated_catalog

    def _version(self) -> int:
        return max(self.location.numbers("version"), default=0)

    def _additions(self, version: int | None = None) -> AppendTable:
        if not self.exists():
            raise FileNotFoundError(f"{self.location.path} holds no catalog")
        version_dir = self.location / f"version={version or self._version()}"
        return AppendTable(version_dir, SCHEMAS["agent_catalog"], "addition")

    def _publish(self, version: int, catalog: DataFrame) -> None:
        with publishing(self.location / f"version={version}") as staging:
            AppendTable(staging, SCHEMAS["agent_catalog"], "addition").write(0, catalog)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from a ``CatalogStore`` or from plain Parquet files.

    A duplicate user agent would duplicate its requests in every lookup join. A store never
    contains duplicates, but plain files are checked on each read.
    """
    store = CatalogStore(spark, path)
    if store.exists():
        return store.read()
    catalog = read_parquet(spark, path, "agent_catalog")
    if (
        duplicate := catalog.groupBy("user_agent")
        .count()
        .filter("count > 1")
        .dropna()
        .first()
    ):
        raise ValueError(
            f"{path} has several rows for the agent {duplicate.user_agent!r}"
        )
    return catalog
