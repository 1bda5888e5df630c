"""Behaviour-based robot detection, independent of the declared user agent."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    floor,
    log,
    log1p,
    unix_seconds,
    when,
    zeroifnull,
)

from devicetrail.functions.times import DAY, HOUR, MINUTE
from devicetrail.models.training import (
    TEST,
    TRAIN,
    UNKNOWN,
    Predictions,
    fit_and_score_binary,
)
from devicetrail.operators.logs import parse_access_requests
from devicetrail.operators.lookup import MATCHED, lookup_user_agent
from devicetrail.plans.scratch import materialize

_TEST_SPLIT_MODULUS = 4
_STATIC_ASSET_PATTERN = r"\.(css|js|png|jpe?g|gif|svg|ico|webp|woff2?|mp4)\z"
_APPROX_DISTINCT_RSD = 0.15


def score_visitors(access_log: DataFrame, catalog: DataFrame) -> Predictions:
    """Score each (host, user agent) pair for robot-like behaviour, using labels from the catalog.

    Neither the user agent nor the host is used as a feature. A quarter of the labelled visitors,
    selected by the timestamp of their first record, is held out for testing.
    """
    visitors = (
        parse_access_requests(access_log)
        .withColumn("second", unix_seconds("request_time"))
        .groupBy("host", "useragent")
        .agg(
            count("*").alias("request_count"),
            F.min("index_time").alias("first_stored"),
            _behaviour_features().alias("behaviour"),
        )
    )
    known_robot = when(col("outcome") == MATCHED, col("is_robot"))
    data_split = (
        when(known_robot.isNull(), UNKNOWN)
        .when(col("first_stored") % _TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
    enriched = lookup_user_agent(
        materialize(visitors), catalog, "useragent", ["is_robot"], typed=True
    )
    examples = enriched.select(
        "host",
        "useragent",
        "request_count",
        known_robot.alias("known_robot"),
        data_split.alias("data_split"),
        array_to_vector(col("behaviour")).alias("features"),
    )
    estimator = LogisticRegression(maxIter=15, tol=1e-4)
    return fit_and_score_binary(
        materialize(examples), "known_robot", "robot_score", estimator, penalty=2
    )


def _behaviour_features() -> Column:
    """Aggregate a visitor's requests into request-type ratios and request-rate features."""
    second = col("second")
    request = col("request")
    path = col("request_path")
    conditions = (
        col("referrer").isin("", "-"),
        request.startswith("HEAD "),
        request.startswith("POST "),
        request.contains("?"),
        path.rlike(_STATIC_ASSET_PATTERN),
        path == "/robots.txt",
        col("status_code").between(300, 399),
        col("status_code").between(400, 499),
        col("remote_user") != "-",
        second % DAY < 6 * HOUR,
    )
    request_count = count("*")
    active_minutes = approx_count_distinct(floor(second / MINUTE), _APPROX_DISTINCT_RSD)
    return array(
        *(count_if(condition) / request_count for condition in conditions),
        log(request_count),
        approx_count_distinct(path, _APPROX_DISTINCT_RSD) / request_count,
        active_minutes / request_count,
        log1p(zeroifnull(F.max(second) - F.min(second)) / request_count),
    )
