"""Sessionization and referrer attribution. Visitors are keyed by site, host and user agent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    unix_seconds,
    when,
    xxhash64,
)

from devicetrail.functions.expressions import alias_columns
from devicetrail.functions.logs import referrer_target, request_target
from devicetrail.functions.times import MINUTE
from devicetrail.operators.logs import parse_access_requests
from devicetrail.operators.lookup import lookup_user_agent
from devicetrail.plans.forests import with_roots
from devicetrail.plans.ordering import with_lag_lead
from devicetrail.plans.scratch import materialize
from devicetrail.plans.sessions import merge_sessions

VISIT_GAP = 30 * MINUTE

_VISITOR_KEYS = ("index_name", "host", "useragent")


def sessionize_visits(
    access_log: DataFrame, catalog: DataFrame, gap: int = VISIT_GAP
) -> DataFrame:
    """Return one row per visit. A visit ends after more than ``gap`` seconds of inactivity."""
    request = struct("request_time", "record_id", "request_path")
    sessions = _parse_timestamped_requests(access_log).withColumns(
        {
            "session_start": col("request_time"),
            "session_end": col("request_time"),
            "request_count": lit(1),
            "entry": request,
            "exit": request,
        }
    )
    aggs = {"request_count": F.sum, "entry": F.min, "exit": F.max}
    return _with_form_factor(
        merge_sessions(sessions, _VISITOR_KEYS, gap, aggs), catalog
    ).select(
        col("entry.record_id").alias("first_record_id"),
        *_VISITOR_KEYS,
        col("session_start").alias("visit_start"),
        col("session_end").alias("visit_end"),
        "request_count",
        col("entry.request_path").alias("entry_path"),
        col("exit.request_path").alias("exit_path"),
        "form_factor",
    )


def attribute_landing_pages(
    access_log: DataFrame, catalog: DataFrame, gap: int = VISIT_GAP
) -> DataFrame:
    """Trace each request's referrer chain back to the visitor's landing request.

    A request's parent is the same visitor's most recent prior request for the referring page,
    at most ``gap`` seconds earlier.
    """
    columns = alias_columns(
        node=col("record_id"),
        visitor=xxhash64(*_VISITOR_KEYS),
        time=unix_seconds("request_time"),
        page=_visitor_page_key(request_target("request")),
        referring_page=_visitor_page_key(referrer_target("referrer")),
        label=col("referrer"),
    )
    parsed = _parse_timestamped_requests(access_log).select("useragent", *columns)
    enriched = _with_form_factor(parsed, catalog).select(*parsed.columns, "form_factor")
    requests = materialize(enriched.drop("useragent"))
    return with_roots(
        _with_parent_requests(requests, gap), layout=["visitor", "time", "node"]
    ).select(
        *alias_columns(
            record_id=col("node"),
            landing_record_id=col("root"),
            landing_referrer=col("label"),
            chain_depth=col("depth"),
        ),
        "form_factor",
    )


def _parse_timestamped_requests(access_log: DataFrame) -> DataFrame:
    return parse_access_requests(access_log).filter(isnotnull("request_time"))


def _with_form_factor(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return lookup_user_agent(
        df, catalog, "useragent", ["form_factor"], before_shuffle=materialize
    )


def _visitor_page_key(target: Column) -> Column:
    """Hash the visitor and page into a compact key to reduce shuffle size."""
    # The separator is unambiguous: only the first field, the site name, can contain a newline.
    digest = unhex(sha2(concat_ws("\n", *_VISITOR_KEYS, target), 256))
    return when(target.isNotNull(), digest)


def _with_parent_requests(requests: DataFrame, gap: int) -> DataFrame:
    """As-of join each request to the latest view of its referring page within ``gap`` seconds."""
    views = requests.filter(isnotnull("page")).select("page", "time", "node")
    referrals = requests.drop("page").withColumnRenamed("referring_page", "page")
    # A self-referring request sorts before its own view, so it cannot become its own parent.
    timeline = views.withColumn("is_view", lit(True)).unionByName(
        referrals.withColumn("is_view", lit(False)), allowMissingColumns=True
    )
    view = when(col("is_view"), struct("time", "node"))
    parent = when(col("time") - col("last_view.time") <= gap, col("last_view.node"))
    return (
        with_lag_lead(
            timeline, ["page"], ["time", "node", "is_view"], view, before="last_view"
        )
        .filter(~col("is_view"))
        .select(
            "node", parent.alias("parent"), "visitor", "time", "label", "form_factor"
        )
    )
