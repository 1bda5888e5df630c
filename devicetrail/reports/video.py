"""Video audience profiles and playback failure rates by device."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from devicetrail.functions.events import (
    client_address,
    is_failure,
    is_play,
    typed_device_agent,
)
from devicetrail.functions.expressions import alias_columns
from devicetrail.operators.lookup import lookup_user_agent, sum_by_device
from devicetrail.plans.aggregates import percentile_from_histogram

# Form factors that get their own count column in the audience profile.
_AUDIENCE_FORM_FACTORS = {
    "smartphone_count": "Smartphone",
    "tablet_count": "Tablet",
    "desktop_count": "Desktop",
}


def failure_rates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the failure rate of distinct plays by brand and OS version.

    ``failure_lift`` is the ratio of each group's rate to the overall rate.
    """
    device_cols = ("brand_name", "device_os", "device_os_version")
    plays = lookup_user_agent(
        events.filter(is_play()), catalog, typed_device_agent(), device_cols
    )
    counts = (
        plays.select("event_id", *device_cols, is_failure().alias("failed"))
        .distinct()
        .groupBy(*device_cols)
        .agg(count("*").alias("play_count"), count_if("failed").alias("failure_count"))
    )
    rate = col("failure_count") / col("play_count")
    overall_rate = counts.agg(F.sum("failure_count") / F.sum("play_count")).scalar()
    return counts.select(
        "*",
        *alias_columns(failure_rate=rate, failure_lift=try_divide(rate, overall_rate))
    )


def audience_profiles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute event counts by form factor, distinct clients and median screen width per video."""
    views = events.filter(isnotnull("video_id"))
    client_counts = views.groupBy("video_id").agg(
        count_distinct(client_address()).alias("client_count")
    )

    screen_histogram = sum_by_device(
        views,
        catalog,
        typed_device_agent(),
        ["form_factor", "resolution_width"],
        by=["video_id"],
        typed=True,
        events=lit(1),
    )

    def sum_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("events")).otherwise(0))

    form_factor = coalesce("form_factor", lit(""))
    width = col("resolution_width")
    count_exprs = {
        "event_count": F.sum("events"),
        **{
            name: sum_events_if(form_factor == value)
            for name, value in _AUDIENCE_FORM_FACTORS.items()
        },
        "other_count": sum_events_if(
            ~form_factor.isin(*_AUDIENCE_FORM_FACTORS.values())
        ),
    }
    median = percentile_from_histogram("resolution_width", "so_far", "measured", 50)
    # Each window partition has one row per form factor and width, so popular videos cause no skew.
    window = Window.partitionBy("video_id")
    profiles = (
        screen_histogram.withColumn(
            "so_far", sum_events_if(width.isNotNull()).over(window.orderBy(width))
        )
        .withColumn("measured", sum_events_if(width.isNotNull()).over(window))
        .groupBy("video_id")
        .agg(*alias_columns(**count_exprs, median_width=median))
    )
    return profiles.join(client_counts, "video_id").select(
        "video_id", *count_exprs, "client_count", "median_width"
    )
