"""Tests comparing sketch-based estimates with exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, isnotnull, lit, struct, timestamp_seconds

from devicetrail.functions.events import client_address, typed_device_agent
from devicetrail.functions.times import utc_date
from devicetrail.operators.logs import parse_access_requests
from devicetrail.operators.lookup import lookup_user_agent
from devicetrail.reports import queries
from devicetrail.reports.cardinality import agents_over_time
from devicetrail.sources.tables import read_table, read_tables
from tests.samples import collect_tuples


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.03, abs=1)


def group_values_by_key(df) -> dict[tuple, list]:
    """Collect the last column's values, grouped by all preceding columns."""
    groups = defaultdict(list)
    for *key, value in df.collect():
        groups[tuple(key)].append(value)
    return groups


def test_brand_reach(spark, folder):
    events, catalog = read_tables(spark, folder, "video_events", "agent_catalog")
    client_agents = (
        events.select(client_address(), typed_device_agent())
        .toDF("client", "agent")
        .dropna()
    )
    enriched = lookup_user_agent(client_agents, catalog, "agent")
    devices_by_brand = group_values_by_key(
        enriched.select("brand_name", struct("client", "agent"))
    )
    expected = {
        brand: (len(devices), approx_estimate(len(set(devices))))
        for (brand,), devices in devices_by_brand.items()
    }
    actual = collect_tuples(queries.brand_reach_estimate(spark, folder))
    assert {brand: tuple(counts) for brand, *counts in actual} == expected


def test_agents_over_time(spark, folder):
    events = read_table(spark, folder, "video_events")
    agents_by_day = group_values_by_key(
        events.select(utc_date("received_at"), typed_device_agent()).dropna()
    )

    def approx_distinct(last_day, window_days: int):
        daily_agents = (
            agents_by_day.get((last_day - timedelta(offset),), ())
            for offset in range(window_days)
        )
        return approx_estimate(len(set().union(*daily_agents)))

    assert collect_tuples(queries.rolling_agent_cardinality(spark, folder)) == [
        (
            day,
            len(agents_by_day[day,]),
            approx_distinct(day, 1),
            approx_distinct(day, 7),
            approx_distinct(day, 99),
        )
        for (day,) in sorted(agents_by_day)
    ]


def test_estimates_stay_accurate_at_high_cardinality(spark):
    events = spark.range(1_000_000).select(
        timestamp_seconds(col("id") % 2 * 86_400).alias("received_at"),
        col("id").cast("string").alias("user_agent"),
        *(
            lit("").alias(header)
            for header in ("x_operamini_phone_ua", "x_ucbrowser_device_ua")
        ),
    )
    *_, last_day = collect_tuples(agents_over_time(events))
    assert last_day[2:] == (
        approx_estimate(500_000),
        approx_estimate(1_000_000),
        approx_estimate(1_000_000),
    )


def test_size_quantiles(spark, folder):
    access_log, catalog = read_tables(spark, folder, "access_log", "agent_catalog")
    responses = lookup_user_agent(
        parse_access_requests(access_log), catalog, "useragent"
    )
    responses_with_size = responses.filter(isnotnull("response_bytes"))
    groups = group_values_by_key(
        responses_with_size.select("index_name", "form_factor", "response_bytes")
    )

    actual = collect_tuples(queries.response_size_quantiles(spark, folder))
    assert len(actual) == len(groups)
    for index_name, form_factor, count, *estimates, max_size in actual:
        sizes = groups[index_name, form_factor]
        assert (count, max_size) == (len(sizes), max(sizes))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in sizes
            assert sum(size < estimate for size in sizes) / count <= quantile + 0.001
            assert sum(size <= estimate for size in sizes) / count >= quantile - 0.001
