"""Reports on log arrival delays and ingestion progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    unix_seconds,
    when,
    zeroifnull,
)

from devicetrail.functions.events import MAX_ARRIVAL_DELAY_SECONDS
from devicetrail.operators.logs import parse_access_requests
from devicetrail.plans.aggregates import percentile_from_histogram
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.ordering import with_running_totals


def arrival_delays(
    access_log: DataFrame, allowed_delay: int = MAX_ARRIVAL_DELAY_SECONDS
) -> DataFrame:
    """Summarize the request-to-ingestion delay in seconds per index, with exact quantiles."""
    delay, count = col("delay"), col("count")
    histogram = (
        parse_access_requests(access_log)
        .filter(isnotnull("request_time"))
        .withColumn("delay", col("index_time") - unix_seconds("request_time"))
        .groupBy("index_name", "delay")
        .count()
    )
    return (
        with_running_totals(histogram, ["index_name"], ["delay"], seen=count)
        .groupBy("index_name")
        .agg(
            F.sum(count).alias("record_count"),
            F.sum(when(delay > allowed_delay, count).otherwise(0)).alias("late_count"),
            F.sum(when(delay < 0, count).otherwise(0)).alias("early_count"),
            (F.sum(delay.cast("double") * count) / F.sum(count)).alias("mean_delay"),
            percentile_from_histogram("delay", "seen", "total_seen", 50).alias(
                "median_delay"
            ),
            percentile_from_histogram("delay", "seen", "total_seen", 99).alias(
                "p99_delay"
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def source_backlogs(
    progress: DataFrame, access_log: DataFrame, forensic_log: DataFrame
) -> DataFrame:
    """Return the unread backlog of each index and file, and flag orphaned checkpoints.

    ``progress_state`` is ``vanished``, ``new``, ``ahead``, ``behind`` or ``current``.
    """
    progress = progress.select("source_name", "saved_position")
    saved_position = col("saved_position")
    end_position = col("end_position")
    records = access_log.select(col("index_name").alias("source_name"), "index_time")
    indexes = (
        join_lookup(records, progress, "source_name")
        .groupBy("source_name", lit("index").alias("source_kind"))
        .agg(
            F.max("index_time").alias("end_position"),
            count_if(col("index_time") > zeroifnull(saved_position)).alias(
                "pending_records"
            ),
        )
    )
    files = forensic_log.groupBy(
        col("file_path").alias("source_name"), lit("file").alias("source_kind")
    ).agg(F.count("*").alias("end_position"))

    pending_lines = greatest(end_position - greatest(saved_position, lit(0)), lit(0))
    state = (
        when(end_position.isNull(), "vanished")
        .when(saved_position.isNull(), "new")
        .when(saved_position > end_position, "ahead")
        .when(saved_position < end_position, "behind")
        .otherwise("current")
    )
    sources = indexes.unionByName(files, allowMissingColumns=True)
    return sources.join(progress, "source_name", "full").select(
        coalesce("source_kind", lit("none")).alias("source_kind"),
        "source_name",
        saved_position,
        end_position,
        coalesce("pending_records", pending_lines).alias("pending_count"),
        state.alias("progress_state"),
    )
