"""Reports on traffic by brand, model and operating system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    unix_date,
    when,
)

from devicetrail.functions.events import client_address, typed_device_agent
from devicetrail.functions.text import ascii_lower, equals_ignoring_case, non_empty
from devicetrail.functions.times import utc_date, utc_week_start
from devicetrail.operators.events import explode_messages
from devicetrail.operators.headers import with_device_agent
from devicetrail.operators.lookup import sum_by_device, lookup_user_agent
from devicetrail.plans.aggregates import share_of_group, top_k_per_group
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.ordering import with_lag_lead
from devicetrail.plans.scratch import materialize


def brand_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count enriched events, not distinct devices, per brand."""
    return events.groupBy(*by, "brand_name").agg(count("*").alias("event_count"))


def brand_shares(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each brand's count and share of the events in ``messages``."""
    events = with_device_agent(explode_messages(messages))
    counts = sum_by_device(
        events, catalog, "device_agent", ["brand_name"], request_count=lit(1)
    )
    total_requests = counts.agg(F.sum("request_count")).scalar()
    return counts.withColumn("request_share", col("request_count") / total_requests)


def roll_up_devices(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count events and distinct clients by form factor, brand and model, with rollup subtotals.

    ``detail_level`` is the number of grouping columns, which distinguishes a subtotal from a null
    capability.
    """
    levels = ["form_factor", "brand_name", "model_name"]
    with_client = events.withColumn("client", client_address())
    per_client = sum_by_device(
        with_client, catalog, typed_device_agent(), levels, by=["client"], count=lit(1)
    )
    # Spark's rollup returns no grand total for empty input, so add a zero-count row to force one.
    zero_count_row = events.sparkSession.range(1).toDF("count")
    return (
        per_client.unionByName(zero_count_row, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("detail_level"),
            F.sum("count").alias("event_count"),
            count_distinct("client").alias("client_count"),
        )
        .filter((col("event_count") > 0) | (col("detail_level") == 0))
        .select("detail_level", *levels, "event_count", "client_count")
    )


def top_daily_brands(events: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Return each day's top ``k`` brands by event count, with their daily share and top model."""
    dated = events.filter(isnotnull("event_time")).withColumn(
        "event_day", utc_date("event_time")
    )
    per_model = sum_by_device(
        dated,
        catalog,
        typed_device_agent(),
        ["brand_name", "model_name"],
        by=["event_day"],
        events=lit(1),
    )
    sort_key = when(col("model_name") != "", struct(-col("events"), "model_name"))
    brands = (
        per_model.groupBy("event_day", "brand_name")
        .agg(
            F.sum("events").alias("event_count"),
            F.min(sort_key)["model_name"].alias("top_model"),
        )
        .withColumn("day_share", share_of_group("event_count", "event_day"))
        .filter(col("brand_name") != "")
    )
    order_by = [desc("event_count"), "brand_name"]
    return top_k_per_group(brands, ["event_day"], order_by, k, "brand_rank").select(
        "event_day", "brand_rank", "brand_name", "event_count", "day_share", "top_model"
    )


def version_shares(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each version's weekly share of its OS's events, with the previous week's share."""
    version_columns = ["device_os", "device_os_version"]
    dated = events.filter(isnotnull("event_time"))
    counts = sum_by_device(
        dated.withColumn("week_start", utc_week_start("event_time")),
        catalog,
        typed_device_agent(),
        version_columns,
        by=["week_start"],
        event_count=lit(1),
    )
    window = Window.partitionBy(*version_columns).orderBy(unix_date("week_start"))
    return (
        counts.filter((col("device_os") != "") & (col("device_os_version") != ""))
        .withColumn(
            "version_share", share_of_group("event_count", "week_start", "device_os")
        )
        .withColumn(
            "previous_share", F.max("version_share").over(window.rangeBetween(-7, -7))
        )
    )


def version_changes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count OS version changes between consecutive events, and the devices that made them.

    A device is keyed by client, ``device_id`` and operating system. Downgrades are included. Most
    devices never change version, so they are filtered out before the events are sorted.
    """
    order_by = ["event_time", "event_id"]
    valid_events = events.select(
        *order_by, client_address().alias("client"), typed_device_agent().alias("agent")
    ).dropna()
    os_columns = ["device_os", "device_os_version"]
    enriched = materialize(
        lookup_user_agent(
            valid_events, catalog, "agent", os_columns, before_shuffle=materialize
        )
        .withColumnRenamed("device_os_version", "to_version")
        .filter("device_id != '' AND device_os != '' AND to_version != ''")
        .select(
            struct("client", "device_id", "device_os").alias("device"),
            *order_by,
            "to_version"
        )
    )
    counts = enriched.groupBy("device").agg(
        count_distinct("to_version").alias("versions")
    )
    changed_devices = materialize(counts.filter("versions > 1").select("device"))
    history = join_lookup(enriched, changed_devices, "device", "left_semi").distinct()
    return (
        with_lag_lead(
            history, ["device"], order_by, col("to_version"), before="from_version"
        )
        .filter(col("from_version") != col("to_version"))
        .groupBy("device.device_os", "from_version", "to_version")
        .agg(
            count("*").alias("change_count"),
            count_distinct("device").alias("device_count"),
        )
    )


def language_preferences(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count events and Save-Data usage by form factor and first Accept-Language code."""
    language = non_empty(
        ascii_lower(regexp_extract("accept_language", r"\A *([A-Za-z]*)", 1))
    )
    counts = sum_by_device(
        events.withColumn("language_code", language),
        catalog,
        typed_device_agent(),
        ["form_factor"],
        by=["language_code"],
        event_count=lit(1),
        save_data_count=equals_ignoring_case("save_data", "on"),
    )
    share = share_of_group("event_count", "form_factor").alias("language_share")
    return counts.select(
        "form_factor", "language_code", "event_count", share, "save_data_count"
    )
