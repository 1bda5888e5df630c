"""Tests for the output written by the file jobs and the backfill. Malformed inputs are synthetic."""

import json

from devicetrail.catalog.maintenance import upsert_catalog
from devicetrail.catalog.store import CatalogStore
from devicetrail.functions.capabilities import STANDARD_CAPABILITIES
from devicetrail.functions.times import DAY
from devicetrail.jobs.attributes import route_attribute_records
from devicetrail.jobs.backfill import EnrichedEvents
from devicetrail.jobs.csv_reports import write_csv_reports
from devicetrail.jobs.event_files import (
    ERROR_LINE_PREFIX,
    enrich_event_files,
    enrich_event_objects,
    ingest_event_files,
)
from devicetrail.jobs.quarantine import split_malformed
from devicetrail.operators.attributes import HeaderSource
from devicetrail.sources.tables import read_tables
from tests.comparing import assert_same_table
from tests.samples import (
    BROKEN_AGENT,
    PHONE_AGENT,
    PHONE_CAPABILITIES,
    TABLET_AGENT,
    TABLET_CAPABILITIES,
    timestamp_at,
    read_output_lines,
    collect_tuples,
    video_event,
)


def write_files(tmp_path, **files: str) -> str:
    input_dir = tmp_path / "in"
    input_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (input_dir / name).write_text(text, encoding="utf-8")
    return str(input_dir)


def test_ingest_writes_one_object_per_event_and_quarantines_malformed_files(
    spark, tmp_path
):
    valid_json = '[{"Accept":"","Event":null,"Other":"x"}]'
    input_dir = write_files(tmp_path, good=valid_json, cut="[{", empty="")
    output = ingest_event_files(
        spark, input_dir, str(tmp_path / "out"), clock=timestamp_at(0.000001)
    )
    assert list(map(json.loads, read_output_lines(tmp_path / "out" / "events"))) == [
        {
            "file_name": "good",
            "event_no": 1,
            "ingest_time": "2025-03-09T00:00:00.000001Z",
            "accept": "",
        }
    ]
    assert collect_tuples(output.unreadable()) == [("cut", "[{"), ("empty", "")]


def test_routes_each_object_to_events_or_error_report(spark, catalog, tmp_path):
    objects = [
        {"User-Agent": PHONE_AGENT, "timestamp": 12},
        {"User-Agent": "two\nlines", "X-Operamini-Phone-Ua": BROKEN_AGENT},
        {"X-Ucbrowser-Device-Ua": BROKEN_AGENT},
        {"Device-Stock-Ua": BROKEN_AGENT, "timestamp": "soon"},
    ]
    text = "".join(json.dumps(item, indent=2) for item in objects)
    input_dir = write_files(tmp_path, sent=text + "{,")
    output = enrich_event_objects(spark, input_dir, catalog, str(tmp_path / "out"))
    events = collect_tuples(output.events(), "event_no", "sent_nanos", "device_name")
    assert events == [(1, 12, "Acme A1"), (4, 0, "")]
    error_lines = sorted(read_output_lines(tmp_path / "out" / "error_report"))
    assert error_lines == [
        f"{ERROR_LINE_PREFIX}null",
        f"{ERROR_LINE_PREFIX}two\\nlines",
    ]
    assert collect_tuples(output.failed_events(), "event_no") == [(2,), (3,)]
    assert collect_tuples(output.unreadable()) == [("sent", "{,")]


def test_output_escapes_non_ascii_characters(spark, catalog, tmp_path):
    accept = "砚\N{GRINNING FACE}"
    events = [
        {
            "User-Agent": TABLET_AGENT,
            "X-Operamini-Phone-Ua": PHONE_AGENT,
            "Accept": accept,
        }
    ]
    input_dir = write_files(
        tmp_path, sent=json.dumps([*events, {"User-Agent": BROKEN_AGENT}])
    )
    enrich_event_files(spark, input_dir, catalog, str(tmp_path / "out"))
    (line,) = read_output_lines(tmp_path / "out" / "events")
    event = json.loads(line)
    assert line.isascii() and "ingest_time" in event and None not in event.values()
    assert (event["accept"], event["device_make"]) == (accept, "Bórea")
    assert read_output_lines(tmp_path / "out" / "error_report") == [
        ERROR_LINE_PREFIX + BROKEN_AGENT
    ]


def test_unused_route_writes_readable_empty_table(spark, table, catalog, tmp_path):
    records_df = table(
        "flow_records", [(1, timestamp_at(0), {"agent": PHONE_AGENT}, b"body")]
    )
    route_attribute_records(
        records_df, catalog, HeaderSource("", "agent"), str(tmp_path / "out")
    )
    success_df, failure_df = (
        spark.read.parquet(f"{tmp_path}/out/{route}")
        for route in ("success", "failure")
    )
    assert success_df.columns == failure_df.columns == records_df.columns
    assert (collect_tuples(success_df, "record_id", "payload"), failure_df.count()) == (
        [(1, b"body")],
        0,
    )


def test_csv_reports_are_sorted_by_count_and_overwritten(spark, tmp_path):
    def generate_reports(*devices: dict) -> dict[str, list[str]]:
        rows = [
            [device.get(name, "") for name in STANDARD_CAPABILITIES]
            for device in devices
        ]
        input_dir = write_files(
            tmp_path, records="\n".join(map(",".join, [STANDARD_CAPABILITIES, *rows]))
        )
        write_csv_reports(spark, input_dir, str(tmp_path / "out"))
        return {
            file.name: file.read_text().splitlines()
            for file in tmp_path.glob("out/[!.]*")
        }

    generate_reports(
        TABLET_CAPABILITIES | {"resolution_height": "2", "resolution_width": "1"}
    )
    (tmp_path / "out" / "notes.txt").write_text("mine")
    other_phone = PHONE_CAPABILITIES | {
        "device_os": "Zed",
        "device_os_version": "13.10",
    }
    assert generate_reports(PHONE_CAPABILITIES, other_phone, other_phone) == {
        "os_counts.csv": ["OS,Count", "Zed,2", "Handix,1"],
        "os_version_counts.csv": ["OS,Version,Count", "Zed,13.10,2", "Handix,9,1"],
        "smartphone_top_5_screensizes.csv": ["Height,Width,Count", "1920,1080,3"],
        "tablet_top_5_screensizes.csv": ["Height,Width,Count"],
        "notes.txt": ["mine"],
    }


def test_accepted_and_quarantined_rows_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    input_dfs = read_tables(
        spark, awkward_dir, "access_log", "forensic_log", "event_messages"
    )
    accepted_df, quarantined_df = split_malformed(*input_dfs, str(tmp_path / "out"))
    source_keys = collect_tuples(
        accepted_df.union(quarantined_df),
        "input_kind",
        "source_name",
        "source_position",
    )
    assert (
        len(source_keys) == len(set(source_keys)) == sum(df.count() for df in input_dfs)
    )


def test_backfill_matches_full_recompute(spark, awkward_dir, tmp_path):
    events_df, catalog_df, updates_df = read_tables(
        spark, awkward_dir, "video_events", "agent_catalog", "catalog_updates"
    )
    event_store = EnrichedEvents(spark, str(tmp_path / "stored"))
    event_store.add(events_df.filter("event_id % 2 = 0"), catalog_df).add(
        events_df, catalog_df
    )
    assert not event_store.backfill(updates_df).isEmpty()
    assert event_store.backfill(updates_df).isEmpty()

    catalog_store = CatalogStore(spark, str(tmp_path / "catalog")).start_from(
        catalog_df
    )
    upsert_catalog(catalog_store, updates_df)
    recomputed_store = EnrichedEvents(spark, str(tmp_path / "fresh")).add(
        events_df, catalog_store.read()
    )
    assert_same_table(
        event_store.table.read().toArrow(), recomputed_store.table.read().toArrow()
    )


def test_backfill_rewrites_only_changed_daily_partitions(
    spark, table, catalog, tmp_path
):
    events_df = table(
        "video_events",
        [video_event(1, 0), video_event(2, DAY, user_agent=TABLET_AGENT)],
    )
    event_store = EnrichedEvents(spark, str(tmp_path)).add(events_df, catalog)
    event_store.backfill(
        table(
            "catalog_updates",
            [(1, TABLET_AGENT, {"device_id": "new"}, None, timestamp_at(0))],
        )
    )
    version_counts = [
        len(list(partition_dir.iterdir()))
        for partition_dir in sorted(tmp_path.glob("period_*"))
    ]
    assert version_counts == [1, 2]
