"""Running event counts per brand as of each message, within 30-second tumbling windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    when,
    zeroifnull,
)

from devicetrail.functions.events import typed_device_agent
from devicetrail.functions.text import BYTE_ORDER_MARK
from devicetrail.functions.times import DAY, interval_start
from devicetrail.operators.events import explode_messages, project_events
from devicetrail.operators.lookup import sum_by_device
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.ordering import CUMULATIVE_FRAME, with_range_chunks
from devicetrail.plans.scratch import materialize_with_metrics
from devicetrail.sinks.tables import AppendTable, TimePartitionedTable, CopyOnWriteTable
from devicetrail.sources.streams import with_message_ids
from devicetrail.streaming.job import Catalog, StreamJob

BATCH_SECONDS = 30

_EMPTY_ARRAY_PATTERN = rf"\A{BYTE_ORDER_MARK}?[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"
_MESSAGE_COUNTS_SCHEMA = (
    "batch_start timestamp, received_at timestamp, message_id bigint,"
    " brands array<struct<brand_name: string, count: bigint>>"
)
_RUNNING_COUNTS_SCHEMA = (
    "batch_start timestamp, message_id bigint, brand_name string, running_count bigint"
)


class RunningBrandCountsJob(StreamJob):
    """Maintains the ``running_counts`` table, regardless of message delivery order.

    Counts reset every ``BATCH_SECONDS`` of ``received_at``. Per-message brand counts are stored
    in ``tallies``, so a window can be recomputed when it receives another message.
    Unaffected windows are not recomputed.
    """

    interval = BATCH_SECONDS

    def __init__(self, catalog: Catalog, output: str, period_seconds: int = DAY):
        super().__init__(catalog, output)
        self.tallies = TimePartitionedTable(
            self.output / "tallies",
            _MESSAGE_COUNTS_SCHEMA,
            AppendTable,
            "batch_start",
            period_seconds,
        )
        self.counts = CopyOnWriteTable(
            self.output / "running_counts",
            _RUNNING_COUNTS_SCHEMA,
            "batch_start",
            period_seconds,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        message_counts = count_brands_per_message(
            with_message_ids(batch_df, batch_id), self.catalog
        )
        periods = self.tallies.write(batch_id, message_counts)
        affected_windows, bounds = materialize_with_metrics(
            self.tallies.read_batch(batch_id, periods).select("batch_start").distinct(),
            first=F.min("batch_start").cast("long"),
            last=F.max("batch_start").cast("long"),
        )
        min_start, max_start = (
            timestamp_seconds(lit(bounds[key])) for key in ("first", "last")
        )
        in_range = col("batch_start").between(min_start, max_start)

        def filter_to_affected_windows(df: DataFrame) -> DataFrame:
            return join_lookup(
                df.filter(in_range), affected_windows, "batch_start", "left_semi"
            )

        stale_counts = filter_to_affected_windows(self.counts.read_with_files(periods))
        updated_counts = compute_running_brand_counts(
            filter_to_affected_windows(self.tallies.read(periods))
        )
        self.counts.revise(batch_id, stale_counts, ["batch_start"], updated_counts)


def count_brands_per_message(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per well-formed message, with ``batch_start`` and event counts per brand."""
    events = project_events(explode_messages(messages))
    message_keys = ["received_at", "message_id"]
    non_empty_counts = (
        sum_by_device(
            events,
            catalog,
            typed_device_agent(),
            ["brand_name"],
            message_keys,
            count=lit(1),
        )
        .groupBy(*message_keys)
        .agg(collect_list(struct("brand_name", "count")).alias("brands"))
    )
    empty_messages = messages.filter(col("message_text").rlike(_EMPTY_ARRAY_PATTERN))
    message_counts = non_empty_counts.union(
        empty_messages.select(*message_keys, array())
    )
    return message_counts.withColumn(
        "batch_start", interval_start("received_at", BATCH_SECONDS)
    )


def compute_running_brand_counts(message_counts: DataFrame) -> DataFrame:
    """For each message, compute the running count of every brand seen so far in its window.

    A traffic burst can make one window arbitrarily large, so messages are split into chunks. Each
    chunk starts from the brand totals of earlier chunks and accumulates only its own messages.
    """
    # Wrap names in structs so that array_position can also match a null brand.
    brand_names = transform("brands", lambda entry: entry.dropFields("count"))
    messages = with_range_chunks(
        message_counts, ["batch_start", "received_at", "message_id"]
    ).withColumns({"place": struct("received_at", "message_id"), "names": brand_names})
    brand_entry = get(
        "brands", array_position("names", struct("brand_name")).cast("int") - 1
    )
    chunk_window = Window.partitionBy("batch_start", "chunk", "brand_name").orderBy(
        "place"
    )
    running_count = col("carried") + F.sum("own").over(
        chunk_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        messages.join(_brands_by_chunk(messages), ["batch_start", "chunk"])
        .filter(col("place") >= col("first_place"))
        .withColumn("own", zeroifnull(brand_entry["count"]))
        .select(
            "batch_start",
            "message_id",
            "brand_name",
            running_count.alias("running_count"),
        )
    )


def _brands_by_chunk(messages: DataFrame) -> DataFrame:
    """Return the brands seen by each chunk's end, with first position and count before the chunk."""
    last_chunks = messages.groupBy("batch_start").agg(
        F.max("chunk").alias("last_chunk")
    )
    chunk_counts = (
        messages.select("batch_start", "chunk", "place", inline("brands"))
        .groupBy("batch_start", "brand_name", col("chunk").alias("seen_in"))
        .agg(F.sum("count").alias("events"), F.min("place").alias("place"))
        .join(last_chunks, "batch_start")
    )
    brand_window = Window.partitionBy("batch_start", "brand_name").orderBy("seen_in")
    cumulative_window = brand_window.rowsBetween(*CUMULATIVE_FRAME)
    events_in_chunk = when(col("chunk") == col("seen_in"), col("events")).otherwise(0)
    return (
        chunk_counts.withColumns(
            {
                "first_place": F.min("place").over(cumulative_window),
                "total": F.sum("events").over(cumulative_window),
                "holds_until": coalesce(
                    lead("seen_in").over(brand_window) - 1, "last_chunk"
                ),
            }
        )
        .withColumn("chunk", explode(sequence("seen_in", "holds_until")))
        .withColumn("carried", col("total") - events_in_chunk)
        .select("batch_start", "chunk", "brand_name", "first_place", "carried")
    )
