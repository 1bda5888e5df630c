"""Tests that each input row is computed only once when the catalog is too large to broadcast."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from devicetrail.jobs.access_log import migrate_access_log
from devicetrail.jobs.log_store import LogStore
from devicetrail.operators.attributes import HeaderSource, enrich_attributes
from devicetrail.operators.lookup import lookup_headers
from devicetrail.plans import joins
from devicetrail.plans.scratch import materialize
from devicetrail.reports.devices import version_changes
from devicetrail.sources.tables import SCHEMAS
from tests.samples import PHONE_AGENT, access_line, timestamp_at, make_df, video_event

ROWS = 50
JOBS = {
    "access_log": (
        lambda row_id: (row_id, "main", row_id, access_line()),
        lambda df, catalog, output: migrate_access_log(
            df, catalog, LogStore(df.sparkSession, output)
        ),
    ),
    "http_requests": (
        lambda row_id: (row_id, timestamp_at(0), [("User-Agent", PHONE_AGENT)]),
        lambda df, catalog, _: lookup_headers(df, catalog).collect(),
    ),
    "flow_records": (
        lambda row_id: (row_id, timestamp_at(0), {"h.User-Agent": PHONE_AGENT}, None),
        lambda df, catalog, _: enrich_attributes(
            df, catalog, HeaderSource("h.")
        ).collect(),
    ),
    "video_events": (
        lambda row_id: video_event(row_id, row_id),
        lambda df, catalog, _: version_changes(df, catalog).collect(),
    ),
}


@pytest.mark.parametrize("layout", JOBS)
def test_each_row_is_read_once(spark_at_scale, catalog_path, tmp_path, layout):
    make_row, job = JOBS[layout]
    df = make_df(spark_at_scale, SCHEMAS[layout], list(map(make_row, range(ROWS))))
    rows_read = spark_at_scale.sparkContext.accumulator(0)

    def count_rows(batches: list[pa.RecordBatch]):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = df.coalesce(2).mapInArrow(count_rows, df.schema)
    job(
        instrumented_df,
        spark_at_scale.read.parquet(catalog_path),
        str(tmp_path / "out"),
    )
    assert rows_read.value == ROWS


def test_hot_key_is_spread_across_partitions(spark_at_scale, catalog_path):
    make_row, _ = JOBS["http_requests"]
    df = make_df(
        spark_at_scale, SCHEMAS["http_requests"], list(map(make_row, range(1_000)))
    )
    enriched = lookup_headers(df, spark_at_scale.read.parquet(catalog_path))
    partition_counts = enriched.groupBy(spark_partition_id(), "outcome").count()
    assert partition_counts.agg(F.max("count")).first()[0] < 400


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_rows_with_hot_keys_are_not_shuffled(spark, monkeypatch, how):
    session = spark.newSession()
    shuffled_counts = []
    salted_join = joins._salted_join
    session.conf.set(joins.BROADCAST_BYTES_KEY, "1000")
    keys = ["k0", "k1", "unknown", None] * 200 + [f"k{n}" for n in range(250, 350)]
    df = session.createDataFrame(list(enumerate(keys)), "id long, key string").coalesce(
        2
    )
    lookup = materialize(
        session.range(400).selectExpr("'k' || id % 300 AS key", "id AS answer")
    )

    def salted_join_spy(left_df, *args):
        shuffled_counts.append(left_df.count())
        return salted_join(left_df, *args)

    monkeypatch.setattr(joins, "_salted_join", salted_join_spy)
    joined = joins.join_lookup(df, lookup, "key", how, before_shuffle=materialize)
    assert Counter(joined.collect()) == Counter(df.join(lookup, "key", how).collect())
    assert shuffled_counts == [100]
