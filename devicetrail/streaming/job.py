"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from devicetrail.catalog.store import CatalogStore
from devicetrail.filesystem import Location
from devicetrail.plans.scratch import scratch_scope

type Catalog = DataFrame | CatalogStore


class StreamJob(ABC):
    """Writes each micro-batch of a stream to the tables in one ``output`` directory.

    The Spark checkpoint is stored in the same directory. After a restart, Spark replays the
    unfinished batch with the same batch ID, and the tables skip any part already written.

    Given a ``CatalogStore``, each batch reads a consistent snapshot of the version that is current
    when it starts, so an upsert takes effect without a restart.
    """

    # Default trigger interval in seconds; can be overridden in ``start``.
    interval = 60

    def __init__(self, catalog: Catalog, output: str):
        self._catalog_source = catalog
        self._open_catalog()
        self.output = Location(self.catalog.sparkSession, output)

    def narrow(self, source: DataFrame) -> DataFrame:
        """Filter and project the source. Doing so in ``process`` is not pushed down to the scan."""
        return source

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def start(self, source: DataFrame, interval: float | None = None) -> StreamingQuery:
        """Process the stream in the background until the returned query is stopped."""
        seconds = self.interval if interval is None else interval
        return self._writer(source).trigger(processingTime=f"{seconds} seconds").start()

    def catch_up(self, source: DataFrame) -> Self:
        """Process all data available since the last checkpoint, then stop."""
        self._writer(source).trigger(availableNow=True).start().awaitTermination()
        return self

    def _open_catalog(self) -> None:
        source = self._catalog_source
        is_store = isinstance(source, CatalogStore)
        self.catalog_version, self.catalog = (
            source.read_versioned() if is_store else (1, source)
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._open_catalog()
            with scratch_scope(batch_df.sparkSession):
                self.process(batch_df, batch_id)

        writer = self.narrow(source).writeStream.foreachBatch(process_batch)
        return writer.option("checkpointLocation", (self.output / "_checkpoint").path)
