"""Access log reports on site traffic by form factor and by robot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from devicetrail.functions.times import HOUR, MINUTE, utc_date
from devicetrail.operators.logs import parse_access_requests
from devicetrail.operators.lookup import lookup_user_agent, sum_by_device
from devicetrail.plans.aggregates import (
    share_of_group,
    top_k_per_group,
    percentile_from_histogram,
)
from devicetrail.plans.ordering import with_running_totals
from devicetrail.plans.scratch import materialize, materialize_with_metrics

_SIZE_PERCENTILES = {"p50_bytes": 50, "p95_bytes": 95, "p99_bytes": 99}
_QUANTILE_ACCURACY = 2_000
_MAX_EXACT_DOUBLE_INT = 1 << 53


def daily_traffic(access_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate requests, hosts, bytes and error responses per site, day and form factor."""

    def is_status_class(digit: str) -> Column:
        return (length("status") == 3) & col("status").startswith(digit)

    measures = {
        "total_bytes": col("response_bytes"),
        "client_errors": is_status_class("4"),
        "server_errors": is_status_class("5"),
    }
    per_host = sum_by_device(
        parse_access_requests(access_log).withColumn(
            "request_day", utc_date("request_time")
        ),
        catalog,
        "useragent",
        ["form_factor"],
        by=["index_name", "request_day", "host"],
        requests=lit(1),
        **measures,
    )
    return per_host.groupBy("index_name", "request_day", "form_factor").agg(
        F.sum("requests").alias("request_count"),
        count("host").alias("host_count"),
        *(F.sum(name).alias(name) for name in measures),
    )


def top_paths(access_log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return each form factor's ``k`` most requested paths and its share of each one's requests."""
    requests = parse_access_requests(access_log).filter(col("request_path") != "")
    counts = sum_by_device(
        requests,
        catalog,
        "useragent",
        ["form_factor"],
        by=["request_path"],
        request_count=lit(1),
    ).withColumn("path_share", share_of_group("request_count", "request_path"))
    order_by = [desc("request_count"), "request_path"]
    return top_k_per_group(counts, ["form_factor"], order_by, k, "path_rank").select(
        "form_factor", "path_rank", "request_path", "request_count", "path_share"
    )


def size_quantiles(access_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate response size percentiles per site and form factor using mergeable sketches.

    Each estimate is an observed size, with a relative rank error of at most 1/2000.
    """
    sizes = parse_access_requests(access_log).select(
        "index_name", "useragent", "response_bytes"
    )
    responses = lookup_user_agent(
        sizes.dropna(),
        catalog,
        "useragent",
        ["form_factor"],
        before_shuffle=materialize,
    ).select(struct("index_name", "form_factor").alias("group"), "response_bytes")
    probabilities = [percent / 100 for percent in _SIZE_PERCENTILES.values()]
    estimates = percentile_approx("response_bytes", probabilities, _QUANTILE_ACCURACY)
    needs_exact = col("max_bytes") > _MAX_EXACT_DOUBLE_INT
    quantiles, metrics = materialize_with_metrics(
        responses.groupBy("group").agg(
            count("*").alias("response_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(_SIZE_PERCENTILES)
            ),
            F.max("response_bytes").alias("max_bytes"),
        ),
        huge=count_if(needs_exact),
    )
    if metrics["huge"]:
        # The sketch stores doubles, which can round sizes above 2**53 to values not in the data.
        affected = responses.join(quantiles.filter(needs_exact), "group", "left_semi")
        quantiles = quantiles.filter(~needs_exact).unionByName(
            _exact_size_quantiles(affected)
        )
    return quantiles.select(
        "group.*", "response_count", *_SIZE_PERCENTILES, "max_bytes"
    )


def robot_load(access_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize each detected robot's requests per site, with its peak in any 60-second window."""
    parsed = parse_access_requests(access_log).select(
        "index_name",
        "useragent",
        "host",
        "request_path",
        "request_time",
        "response_bytes",
    )
    requests = lookup_user_agent(
        parsed,
        catalog,
        "useragent",
        ["is_robot"],
        typed=True,
        before_shuffle=materialize,
    )
    time = unix_seconds("request_time").alias("time")
    hit = struct("device_id", "host", "request_path", time)
    # Non-robot requests collapse into one row per site, so one pass also yields the site totals.
    counts = materialize(
        requests.groupBy("index_name", when(col("is_robot"), hit).alias("hit")).agg(
            count("*").alias("requests"), F.sum("response_bytes").alias("bytes")
        )
    )
    site_totals = counts.groupBy("index_name").agg(
        F.sum("requests").alias("site_requests")
    )
    robot_hits = counts.filter(isnotnull("hit")).withColumn(
        "robot", struct("index_name", "hit.device_id")
    )
    return (
        robot_hits.groupBy("robot")
        .agg(
            F.sum("requests").alias("request_count"),
            count_distinct("hit.host").alias("host_count"),
            count_distinct("hit.request_path").alias("path_count"),
            zeroifnull(F.sum("bytes")).alias("total_bytes"),
        )
        .join(_peak_rates(robot_hits), "robot", "left")
        .join(site_totals, col("robot.index_name") == col("index_name"))
        .select(
            "robot.*",
            "request_count",
            "host_count",
            "path_count",
            "total_bytes",
            (col("request_count") / col("site_requests")).alias("site_share"),
            zeroifnull("peak").alias("peak_per_minute"),
        )
    )


def _exact_size_quantiles(responses: DataFrame) -> DataFrame:
    histogram = responses.groupBy("group", "response_bytes").count()
    cumulative = with_running_totals(
        histogram, ["group"], ["response_bytes"], seen=col("count")
    )
    return cumulative.groupBy("group").agg(
        F.sum("count").alias("response_count"),
        *(
            percentile_from_histogram(
                "response_bytes", "seen", "total_seen", percent
            ).alias(name)
            for name, percent in _SIZE_PERCENTILES.items()
        ),
        F.max("response_bytes").alias("max_bytes"),
    )


def _peak_rates(robot_hits: DataFrame) -> DataFrame:
    """Return each robot's peak request count over a sliding one-minute window.

    The window is partitioned by hour. The last 59 seconds of each hour are replicated into the
    next, so windows that cross an hour boundary stay complete.
    """
    time = col("hit.time")
    hours = array_distinct(array(floor(time / HOUR), floor((time + MINUTE - 1) / HOUR)))
    minute_window = (
        Window.partitionBy("robot", "hour").orderBy("time").rangeBetween(1 - MINUTE, 0)
    )
    return (
        robot_hits.filter(time.isNotNull())
        .withColumn("hour", explode(hours))
        .groupBy("robot", "hour", time.alias("time"))
        .agg(F.sum("requests").alias("requests"))
        .withColumn("rate", F.sum("requests").over(minute_window))
        .groupBy("robot")
        .agg(F.max("rate").alias("peak"))
    )
