"""Reports on detection coverage and the data lost to header allow lists and the typed schema."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from devicetrail.functions.events import (
    ALTERNATE_VIDEO_KEY,
    TYPED_COLUMN_KEYS,
    typed_device_agent,
)
from devicetrail.functions.expressions import alias_columns
from devicetrail.functions.headers import (
    DEVICE_HEADERS,
    LONG_ALLOW_LIST,
    SHORT_ALLOW_LIST,
)
from devicetrail.functions.text import first_non_empty
from devicetrail.operators.events import explode_messages
from devicetrail.operators.headers import (
    drop_repeated_headers,
    with_device_agent,
    with_header_values,
)
from devicetrail.operators.logs import parse_access_log, parse_forensic_log
from devicetrail.operators.lookup import lookup_user_agent
from devicetrail.plans.aggregates import share_of_group
from devicetrail.plans.layout import repartition_small_input
from devicetrail.plans.scratch import materialize, materialize_with_metrics

_HEADER_ALLOW_LISTS = {
    "long_list": LONG_ALLOW_LIST,
    "short_list": SHORT_ALLOW_LIST,
    "user_agent_only": ("User-Agent",),
}


def outcomes_by_source(
    events: DataFrame,
    requests: DataFrame,
    messages: DataFrame,
    access_log: DataFrame,
    forensic_log: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Count requests and distinct user agents by source table and lookup outcome."""
    agents = {
        "video_events": events.select(typed_device_agent()),
        "http_requests": with_device_agent(repartition_small_input(requests)).select(
            "device_agent"
        ),
        "event_messages": with_device_agent(explode_messages(messages)).select(
            "device_agent"
        ),
        "access_log": parse_access_log(access_log).select("useragent"),
        "forensic_log": with_device_agent(parse_forensic_log(forensic_log)).select(
            "device_agent"
        ),
    }
    labelled = (
        rows.withColumn("source_table", lit(name)) for name, rows in agents.items()
    )
    all_requests = functools.reduce(DataFrame.union, labelled).toDF(
        "agent", "source_table"
    )
    per_agent = all_requests.groupBy("source_table", "agent").count()
    return (
        lookup_user_agent(per_agent, catalog, "agent", [], skewed=False)
        .groupBy("source_table", "outcome")
        .agg(F.sum("count").alias("request_count"), count("agent").alias("agent_count"))
        .withColumn("request_share", share_of_group("request_count", "source_table"))
    )


def compare_header_choices(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare the form factors and devices detected with all headers and with each allow list."""
    columns = {f"header_{index}": name for index, name in enumerate(DEVICE_HEADERS)}
    agents = {"full": first_non_empty(*columns)}
    for choice, allow_list in _HEADER_ALLOW_LISTS.items():
        allowed = set(map(str.lower, allow_list))
        allowed_columns = (
            column for column, name in columns.items() if name.lower() in allowed
        )
        agents[choice] = first_non_empty(*allowed_columns)
    compared = materialize(
        with_header_values(repartition_small_input(requests), columns, ignore_case=True)
        .groupBy(*alias_columns(**agents))
        .count()
    ).unpivot(["full", "count"], list(_HEADER_ALLOW_LISTS), "header_choice", "chosen")

    for side in ("full", "chosen"):
        compared = lookup_user_agent(
            compared, catalog, side, ["form_factor"]
        ).withColumnsRenamed(
            {"device_id": f"{side}_device_id", "form_factor": f"{side}_form_factor"}
        )
    is_same_device = col("full_device_id").eqNullSafe(col("chosen_device_id"))
    return compared.groupBy(
        "header_choice", "full_form_factor", "chosen_form_factor"
    ).agg(
        F.sum("count").alias("request_count"),
        F.sum(when(is_same_device, 0).otherwise(col("count"))).alias("changed_count"),
    )


def profile_event_keys(messages: DataFrame) -> DataFrame:
    """Profile each event key: its frequency, its cardinality and whether it has a typed column."""
    entries = drop_repeated_headers(explode_messages(messages)).select(
        "received_at", posexplode_outer("headers").alias("place", "entry")
    )
    # led_events counts each event once: under its first key, or under null if it has no keys.
    per_value = entries.groupBy(
        col("entry.header_name").alias("key_name"),
        col("entry.header_value").alias("value"),
    ).agg(
        count("*").alias("events"),
        count_if(zeroifnull("place") == 0).alias("led_events"),
        F.min("received_at").alias("first_seen"),
    )
    per_key, metrics = materialize_with_metrics(
        per_value.groupBy("key_name").agg(
            F.sum("events").alias("event_count"),
            F.sum(when(col("value") != "", 0).otherwise(col("events"))).alias(
                "blank_count"
            ),
            count("value").alias("value_count"),
            F.min("first_seen").alias("first_seen"),
            F.sum("led_events").alias("led_events"),
        ),
        all_events=zeroifnull(F.sum("led_events")),
    )
    return per_key.filter(isnotnull("key_name")).select(
        "key_name",
        "event_count",
        (col("event_count") / metrics["all_events"]).alias("event_share"),
        "blank_count",
        "value_count",
        "first_seen",
        col("key_name")
        .isin(*TYPED_COLUMN_KEYS.values(), ALTERNATE_VIDEO_KEY)
        .alias("is_typed"),
    )
