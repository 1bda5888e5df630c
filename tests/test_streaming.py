"""Tests for streaming job outputs and their consistency across batching, arrival order and restarts."""

import csv
import json
import random
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from devicetrail.catalog.maintenance import upsert_catalog
from devicetrail.catalog.rules import RuleSet, classify_agents
from devicetrail.catalog.store import CatalogStore
from devicetrail.cli.commands import STREAMS
from devicetrail.filesystem import Location
from devicetrail.functions.times import DAY, HOUR
from devicetrail.operators.attributes import HEADER_PREFIX, HeaderSource
from devicetrail.sinks.tables import AppendTable, TimePartitionedTable
from devicetrail.sources.streams import stream_lines, stream_parquet, stream_table
from devicetrail.sources.tables import SCHEMAS, read_table, table_path
from devicetrail.streaming.attributes import AttributeRoutingJob
from devicetrail.streaming.catalog_growth import CatalogGrowthJob
from devicetrail.streaming.job import StreamJob
from devicetrail.streaming.messages import (
    DeviceStreamJob,
    TypedStreamJob,
    VersionedStreamJob,
)
from devicetrail.streaming.running_counts import RunningBrandCountsJob
from devicetrail.streaming.sessions import ViewingSessionsJob
from devicetrail.streaming.windows import BrandWindowsJob, FailureAlertsJob
from tests.comparing import assert_same_table
from tests.samples import (
    BROKEN_AGENT,
    PHONE_AGENT,
    START_TIME,
    TABLET_AGENT,
    UNKNOWN_AGENT,
    make_arrow_table,
    timestamp_at,
    make_df,
    make_message,
    collect_tuples,
    video_event,
)
from tests.together import run_cases_concurrently


class StreamInputFolder:
    """An input directory that feeds a file stream one Parquet file at a time."""

    def __init__(self, spark, base_dir: Path, layout: str):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.layout = layout
        self.folder.mkdir()

    def deliver(self, rows: pa.Table | list[tuple]):
        """Write the rows to a new Parquet file and return a streaming DataFrame over the directory."""
        rows = (
            make_arrow_table(SCHEMAS[self.layout], rows)
            if isinstance(rows, list)
            else rows
        )
        pq.write_table(
            rows, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return stream_parquet(self.spark, str(self.folder), self.layout)


def get_job_tables(job: StreamJob) -> dict[str, AppendTable | TimePartitionedTable]:
    return {
        name: value
        for name, value in vars(job).items()
        if isinstance(value, AppendTable | TimePartitionedTable)
    }


def run_until_crash(job: StreamJob, source_df, after_one_table: bool) -> None:
    """Run a job and inject a failure into its next micro-batch.

    Fail after the first table write if ``after_one_table`` is true, otherwise after all table writes.
    """

    def call_then_fail(method, *args):
        method(*args)
        raise RuntimeError("stopped by the test")

    write_methods = [
        (table, "write" if isinstance(table, TimePartitionedTable) else "publish")
        for table in get_job_tables(job).values()
    ]
    for target, method_name in write_methods if after_one_table else [(job, "process")]:
        setattr(
            target, method_name, partial(call_then_fail, getattr(target, method_name))
        )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(source_df)


@pytest.fixture(scope="module")
def outcome(request, spark, awkward_dir, tmp_path_factory):
    catalog = read_table(spark, awkward_dir, "agent_catalog")
    rules = RuleSet(read_table(spark, awkward_dir, "detection_rules"))
    extra_settings = {
        "attributes": {"headers": HeaderSource(HEADER_PREFIX)},
        "catalog-growth": {"resolve": partial(classify_agents, rules=rules)},
        "failure-alerts": {"min_plays": 3},
    }
    root = tmp_path_factory.mktemp("streams")

    def check_recovery(name: str) -> None:
        job_class, layout = STREAMS[name]
        make_job = partial(job_class, catalog, **extra_settings.get(name, {}))
        baseline_job = make_job(str(root / name / "calm")).catch_up(
            stream_table(spark, awkward_dir, layout)
        )

        rows = pq.read_table(table_path(awkward_dir, layout))
        batch_ids = random.Random(1).choices(range(3), k=len(rows))
        first, second, third = (
            rows.filter([batch_id == n for batch_id in batch_ids]) for n in range(3)
        )
        input_dir = StreamInputFolder(spark, root / name, layout)
        output_path = str(root / name / "disturbed")
        make_job(output_path).catch_up(input_dir.deliver(first))
        source_df = input_dir.deliver(second)
        for after_one_table in (True, False):
            run_until_crash(make_job(output_path), source_df, after_one_table)
        recovered_job = make_job(output_path).catch_up(input_dir.deliver(third))

        for table_name in get_job_tables(baseline_job):
            actual, expected = (
                getattr(job, table_name).read().toArrow()
                for job in (recovered_job, baseline_job)
            )
            assert len(expected) > 0
            assert_same_table(actual, expected)
            if table_name != "records":
                stored_df = spark.read.parquet(
                    getattr(recovered_job, table_name).location.path
                )
                assert stored_df.count() == len(expected)

    yield from run_cases_concurrently(request, check_recovery)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_restarts_match_single_batch_output(outcome, name):
    outcome(name)


def test_catalog_change_before_restart_does_not_misroute_records(
    spark, table, catalog, tmp_path
):
    records = [
        (1, timestamp_at(0), {"agent": PHONE_AGENT}, None),
        (2, timestamp_at(0), {"agent": BROKEN_AGENT}, None),
    ]
    source_df = StreamInputFolder(spark, tmp_path, "flow_records").deliver(records)
    settings = {
        "output": str(tmp_path / "out"),
        "headers": HeaderSource(attribute_name="agent"),
    }
    run_until_crash(
        AttributeRoutingJob(catalog, **settings), source_df, after_one_table=True
    )

    inverted_catalog = table(
        "agent_catalog", [(PHONE_AGENT, None, "Timed out"), (BROKEN_AGENT, {}, None)]
    )
    job = AttributeRoutingJob(inverted_catalog, **settings).catch_up(source_df)
    assert collect_tuples(job.success.read(), "record_id") == [(1,)]
    assert collect_tuples(job.failure.read(), "record_id") == [(2,)]


def test_device_stream_processes_raw_text_lines(spark, catalog, tmp_path):
    failing_message = make_message(TABLET_AGENT, BROKEN_AGENT)
    lines = [
        make_message(PHONE_AGENT, PHONE_AGENT, UNKNOWN_AGENT),
        "noise",
        failing_message,
        "[]",
        make_message(TABLET_AGENT),
    ]
    (tmp_path / "lines.txt").write_text("\n".join(lines), encoding="utf-8")
    job = DeviceStreamJob(catalog, str(tmp_path / "out"))
    job.catch_up(stream_lines(spark, str(tmp_path / "lines.txt")))

    assert collect_tuples(job.brand_counts.read()) == [
        (1, "", 1),
        (1, "Acme", 2),
        (5, "Bórea", 1),
    ]
    assert collect_tuples(job.devices.read())[0] == (
        1,
        1,
        "Acme A1",
        "Handix 9",
        "Smartphone",
    )
    assert collect_tuples(job.set_aside.read().drop("received_at")) == [
        (2, lines[1], "malformed", None),
        (3, lines[2], "lookup_failed", "Detection failed"),
    ]
    records = [
        record
        for file in (tmp_path / "out" / "evs_records").rglob("*.csv")
        for record in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    phone_record = next(
        record for record in records if record["device_id"] == "acme_a1"
    )
    assert len(records) == 4 and json.loads(phone_record["other_capabilities"]) == {
        "input_kind": "touch"
    }


def test_running_query_reads_new_files_and_assigns_unique_message_ids(
    spark, catalog, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = TypedStreamJob(catalog, str(tmp_path / "out"))
    query = job.start(stream_lines(spark, str(input_dir)), interval=0.1)
    try:
        for name in ("first", "second"):
            (tmp_path / name).write_text(make_message(PHONE_AGENT))
            (tmp_path / name).rename(input_dir / name)
            while len(job.events.numbers()) < len(list(input_dir.iterdir())):
                query.processAllAvailable()
    finally:
        query.stop()
    assert len(set(collect_tuples(job.events.read(), "message_id"))) == 2
    assert (DeviceStreamJob.interval, TypedStreamJob.interval) == (10, 30)


@pytest.mark.parametrize("split_bytes", [300, 1 << 20])
def test_message_ids_are_independent_of_input_partitioning(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    lines = [f"line {number}" for number in range(1, 201)]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a").write_text("\n".join(lines[:50]))
    (tmp_path / "inbox" / "b").write_text("\n".join(lines[50:]))
    job = TypedStreamJob(
        make_df(session, SCHEMAS["agent_catalog"], []), str(tmp_path / "out")
    )
    job.catch_up(stream_lines(session, str(tmp_path / "inbox")))
    assert collect_tuples(job.set_aside.read(), "message_id", "message_text") == list(
        enumerate(lines, 1)
    )


def test_socket_and_file_sources_share_leading_columns(spark, tmp_path):
    # The stream is never started, so no connection is opened.
    socket_df = stream_lines(spark, "socket://feed.example:9999")
    assert socket_df.dtypes[:2] == stream_lines(spark, str(tmp_path)).dtypes[:2]


def test_catalog_growth_resolves_each_new_agent_once(spark, table, catalog, tmp_path):
    rules = RuleSet(table("detection_rules", [(1, "Unheard", {"device_id": "found"})]))
    resolve_calls = []

    def resolve(agents_df):
        resolve_calls.append(collect_tuples(agents_df))
        return classify_agents(agents_df, rules)

    input_dir = StreamInputFolder(spark, tmp_path, "event_messages")
    for message_id, agents in enumerate(
        [
            (UNKNOWN_AGENT, PHONE_AGENT, BROKEN_AGENT),
            (UNKNOWN_AGENT,),
            (UNKNOWN_AGENT, "new"),
        ]
    ):
        job = CatalogGrowthJob(catalog, str(tmp_path / "out"), resolve)
        job.catch_up(
            input_dir.deliver([(message_id, timestamp_at(0), make_message(*agents))])
        )
    assert resolve_calls == [[(UNKNOWN_AGENT,)], [("new",)]]
    learned_agents = collect_tuples(
        job.learned_agents(), "user_agent", "device_id", "event_count"
    )
    assert learned_agents == [(UNKNOWN_AGENT, "found", 3), ("new", "generic", 1)]


def test_future_timestamp_does_not_mark_other_events_late(spark, catalog, tmp_path):
    input_dir = StreamInputFolder(spark, tmp_path, "video_events")
    job = BrandWindowsJob(catalog, str(tmp_path / "out"))
    job.catch_up(input_dir.deliver([video_event(1, 400 * DAY, delay=-400 * DAY)]))
    job.catch_up(
        input_dir.deliver(
            [video_event(2, 0, delay=300), video_event(3, 0, delay=300.5)]
        )
    )
    assert collect_tuples(job.windows.read(), "event_count") == [(1,), (1,)]
    assert collect_tuples(job.late.read(), "event_id") == [(3,)]


def test_out_of_order_event_merges_two_stored_sessions(spark, catalog, tmp_path):
    input_dir = StreamInputFolder(spark, tmp_path, "video_events")
    for events, expected_counts in (
        ([video_event(1, 0), video_event(2, HOUR)], [(1,), (1,)]),
        ([video_event(3, HOUR / 2), video_event(1, 0)], [(3,)]),
    ):
        job = ViewingSessionsJob(catalog, str(tmp_path / "out")).catch_up(
            input_dir.deliver(events)
        )
        assert collect_tuples(job.sessions.read(), "event_count") == expected_counts


def test_out_of_order_event_rewrites_only_affected_session_files(
    spark, catalog, tmp_path
):
    input_dir = StreamInputFolder(spark, tmp_path, "video_events")
    sessions_dir = tmp_path / "out" / "sessions"
    job = ViewingSessionsJob(catalog, str(tmp_path / "out"))
    unrelated_events = [
        video_event(1, 0, user_agent=TABLET_AGENT),
        video_event(2, 5 * HOUR),
        video_event(3, DAY),
    ]
    job.catch_up(input_dir.deliver(unrelated_events))
    original_files = set(sessions_dir.rglob("part-*"))
    job.catch_up(input_dir.deliver([video_event(4, 0)]))
    job.catch_up(input_dir.deliver([video_event(5, 60)]))
    assert len(set(sessions_dir.rglob("part-*")) ^ original_files) == 1
    assert collect_tuples(spark.read.parquet(str(sessions_dir)), "event_count") == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]


def test_running_counts_recover_from_crash_during_update(
    spark, catalog, tmp_path, monkeypatch
):
    input_dir = StreamInputFolder(spark, tmp_path, "event_messages")
    output_path = str(tmp_path / "out")
    first_batch = [
        (1, timestamp_at(5), make_message(PHONE_AGENT, PHONE_AGENT)),
        (2, timestamp_at(29), "[]"),
        (3, timestamp_at(30), make_message(PHONE_AGENT)),
    ]
    RunningBrandCountsJob(catalog, output_path).catch_up(input_dir.deliver(first_batch))
    source_df = input_dir.deliver(
        [(4, timestamp_at(1), make_message(TABLET_AGENT, PHONE_AGENT))]
    )
    original_move_to = Location.move_to

    def move_or_fail(location, target):
        if "running_counts" in target.path and target.name == "batch_no=1":
            raise RuntimeError("stopped by the test")
        return original_move_to(location, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        RunningBrandCountsJob(catalog, output_path).catch_up(source_df)
    counts_df = (
        RunningBrandCountsJob(catalog, output_path).catch_up(source_df).counts.read()
    )
    assert collect_tuples(counts_df.drop("batch_start")) == [
        *((1, "Acme", 3), (1, "Bórea", 1), (2, "Acme", 3), (2, "Bórea", 1)),
        *((3, "Acme", 1), (4, "Acme", 1), (4, "Bórea", 1)),
    ]


def test_job_picks_up_catalog_upsert_between_batches(spark, table, catalog, tmp_path):
    input_dir = StreamInputFolder(spark, tmp_path, "event_messages")
    store = CatalogStore(spark, str(tmp_path / "catalog")).start_from(catalog)
    job = VersionedStreamJob(store, str(tmp_path / "out"))
    job.catch_up(input_dir.deliver([(1, timestamp_at(0), make_message(UNKNOWN_AGENT))]))
    upsert_catalog(
        store,
        table(
            "catalog_updates",
            [(1, UNKNOWN_AGENT, {"device_id": "new"}, "", timestamp_at(0))],
        ),
    )
    job.catch_up(input_dir.deliver([(2, timestamp_at(1), make_message(UNKNOWN_AGENT))]))
    actual = collect_tuples(
        job.events.read(), "message_id", "catalog_version", "device_id"
    )
    assert actual == [(1, 1, "generic"), (2, 2, "new")]


def test_alerts_are_recomputed_for_out_of_order_events(spark, catalog, tmp_path):
    input_dir = StreamInputFolder(spark, tmp_path, "video_events")
    make_job = partial(FailureAlertsJob, catalog, str(tmp_path / "out"))

    def get_alert_hours(job) -> list[int]:
        hour_offset = (unix_seconds("window_start") - START_TIME.timestamp()) / HOUR
        return [
            hour for (hour,) in collect_tuples(job.alerts.read().select(hour_offset))
        ]

    event_names = ["VIDEO_FAILURE"] * 5 + ["VIDEO_OK"] * 15
    outage_events = [
        video_event(i, i, event_name=name) for i, name in enumerate(event_names)
    ]
    job = make_job().catch_up(
        input_dir.deliver([*outage_events, video_event(99, 2 * DAY)])
    )
    assert get_alert_hours(job) == [-5, -4, -3, -2, -1, 0]
    # This successful play drops the failure rate of the last three windows below 25%.
    job = make_job().catch_up(input_dir.deliver([video_event(20, 3 * HOUR)]))
    assert get_alert_hours(job) == [-5, -4, -3]
