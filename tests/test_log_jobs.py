"""Tests for incremental runs and crash recovery of the periodic log jobs."""

import json
import os
import time

import pytest

from devicetrail.catalog.maintenance import AutoRefreshCatalog
from devicetrail.catalog.rules import RuleSet, classify_agents
from devicetrail.catalog.store import CatalogStore
from devicetrail.filesystem import Location
from devicetrail.jobs import forensic_log, log_backfill
from devicetrail.jobs.access_log import migrate_access_log, retry_failed_lookups
from devicetrail.jobs.forensic_log import ingest_forensic_log
from devicetrail.jobs.lease import LEASE_SECONDS, AlreadyRunningError, exclusive
from devicetrail.jobs.log_backfill import backfill_capabilities
from devicetrail.jobs.log_store import FILES, INDEXES, LogStore
from devicetrail.operators.policies import LookupFailedError
from tests.samples import (
    BROKEN_AGENT,
    PHONE_AGENT,
    UNKNOWN_AGENT,
    access_line,
    forensic_line,
    collect_tuples,
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def store(spark, tmp_path):
    return LogStore(spark, str(tmp_path / "destination"))


def read_payloads(table) -> list[dict]:
    return [
        json.loads(text)
        for *_, text in collect_tuples(table.read(), "position", "origin", "payload")
    ]


def read_record_ids(table) -> list[int]:
    return sorted(payload["record_id"] for payload in read_payloads(table))


def read_saved_positions(store, kind=INDEXES) -> dict[str, int]:
    return dict(
        collect_tuples(store.progress[kind].read(), "source_name", "saved_position")
    )


def test_initial_migration_processes_all_records(table, catalog, store):
    lines = [
        access_line(),
        access_line(UNKNOWN_AGENT),
        access_line(BROKEN_AGENT),
        "noise",
        None,
    ]
    raw_log = table(
        "access_log", [(n, "main", 100 + n, line) for n, line in enumerate(lines)]
    )
    migrate_access_log(raw_log, catalog, store, clock=0, capabilities=["input_kind"])

    assert read_payloads(store.records)[0] == {
        "record_id": 0,
        "index_name": "main",
        "index_time": 100,
        "host": "192.0.2.1",
        "remote_user": "-",
        "log_time": "09/Mar/2025:00:00:00 +0000",
        "request": "GET / HTTP/1.1",
        "status": "200",
        "response_size": "5",
        "referrer": "-",
        "useragent": PHONE_AGENT,
        "outcome": "matched",
        "device_id": "acme_a1",
        "input_kind": "touch",
    }
    assert read_record_ids(store.records) == [0, 1]
    assert [
        (payload["reason"], payload.get("raw_line"))
        for payload in read_payloads(store.rejected)
    ] == [
        ("lookup_failed", lines[2]),
        ("malformed", "noise"),
        ("malformed", None),
    ]
    assert read_saved_positions(store) == {"main": 101}


def test_incremental_migration_uses_exclusive_time_bounds(table, catalog, store):
    rows = [(second, "main", second, access_line()) for second in (100, 101, 698, 700)]
    rows += [(699, "main", 699, "noise"), (5, "new", 5, access_line())]
    raw_log = table("access_log", rows)
    store.create(table("ingest_progress", [("main", 100), ("other.log", 7)]))

    for _ in range(2):
        migrate_access_log(raw_log, catalog, store, clock=1_000)
        assert (read_record_ids(store.records), read_record_ids(store.rejected)) == (
            [5, 101, 698],
            [699],
        )
        assert read_saved_positions(store) == {"main": 698, "new": 5, "other.log": 7}
    migrate_access_log(raw_log, catalog, store, clock=1_000, delay=299)
    assert (read_record_ids(store.records), read_record_ids(store.rejected)) == (
        [5, 101, 698, 700],
        [699],
    )


def test_late_arriving_rejected_records_are_not_lost(table, catalog, store):
    rows = [(1, "main", 100, access_line()), (2, "main", 105, "noise")]
    migrate_access_log(table("access_log", rows), catalog, store)
    rows += [(3, "main", 105, access_line(BROKEN_AGENT)), (4, "main", 104, "noise")]
    rows += [(5, "main", 105, access_line()), (6, "main", 110, access_line())]
    for _ in range(2):
        migrate_access_log(table("access_log", rows), catalog, store)
        assert (read_record_ids(store.records), read_record_ids(store.rejected)) == (
            [1, 5, 6],
            [2, 3, 4],
        )


def test_both_time_bounds_are_pushed_down_to_scan(table, catalog, store, monkeypatch):
    raw_log = table(
        "access_log", [(second, "main", second, "") for second in (100, 150, 900)]
    )
    store.create(table("ingest_progress", [("main", 100)]))

    def get_physical_plan(kind, prepare, _):
        return (
            prepare(store.progress[kind].read())
            .envelopes._jdf.queryExecution()
            .sparkPlan()
        )

    monkeypatch.setattr(store, "run", get_physical_plan)
    log_scan = (
        migrate_access_log(raw_log, catalog, store, clock=1_000).collectLeaves().head()
    )
    pushed_filters = log_scan.metadata().apply("PushedFilters")
    assert (
        "GreaterThanOrEqual(index_time,150)" in pushed_filters
        and "LessThan(index_time,700)" in pushed_filters
    )


@pytest.mark.parametrize(
    "unreached", ["runs", "rejected", "records", f"progress/{INDEXES}"]
)
def test_crash_before_any_rename_causes_no_data_loss_or_duplicates(
    table, catalog, store, monkeypatch, unreached
):
    lines = [access_line(), "noise"] * 2
    raw_log = table(
        "access_log", [(n, "main", n, line) for n, line in enumerate(lines, 1)]
    )
    move_to = Location.move_to

    def move_or_crash(source, target):
        if target.parent.path.endswith(unreached):
            raise SimulatedCrash
        return move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", move_or_crash)
        migrate_access_log(raw_log, catalog, store.create(), clock=303)
    migrate_access_log(raw_log, catalog, store, clock=1_000)
    assert (read_record_ids(store.records), read_record_ids(store.rejected)) == (
        [1, 3],
        [2, 4],
    )
    assert read_saved_positions(store) == {"main": 3}


def test_retry_failed_lookups_is_idempotent(table, catalog, store):
    agents = [BROKEN_AGENT, PHONE_AGENT, BROKEN_AGENT]
    raw_log = table(
        "access_log",
        [(n, "main", n, access_line(agent)) for n, agent in enumerate(agents, 1)],
    )
    migrate_access_log(raw_log, catalog, store)

    fixed_catalog = table(
        "agent_catalog", [(BROKEN_AGENT, {"device_id": "mended"}, None)]
    )
    for _ in range(2):
        retry_failed_lookups(fixed_catalog, store)
        assert (read_record_ids(store.records), read_record_ids(store.rejected)) == (
            [1, 2, 3],
            [],
        )
    migrate_access_log(raw_log, fixed_catalog, store)
    retry_failed_lookups(fixed_catalog, store)
    assert read_record_ids(store.records) == [1, 2, 3]


def test_record_recovered_by_migration_is_not_retried(table, catalog, store):
    raw_log = table(
        "access_log",
        [(1, "main", 1, access_line(BROKEN_AGENT)), (2, "main", 2, "noise")],
    )
    migrate_access_log(raw_log, catalog, store)
    fixed_catalog = table(
        "agent_catalog", [(BROKEN_AGENT, {"device_id": "mended"}, None)]
    )
    migrate_access_log(raw_log, fixed_catalog, store)
    assert (read_record_ids(store.records), read_record_ids(store.rejected)) == (
        [1],
        [2],
    )
    retry_failed_lookups(fixed_catalog, store)
    assert (read_record_ids(store.records), read_record_ids(store.rejected)) == (
        [1],
        [2],
    )


def test_numbered_runs_are_idempotent_and_ordered(table, catalog, store):
    raw_log = table("access_log", [(1, "main", 1, access_line())])
    assert [
        migrate_access_log(raw_log, catalog, store, run_no=5) for _ in range(2)
    ] == [5, 5]
    assert store.records.numbers() == [5]
    with pytest.raises(ValueError, match="run 4 cannot follow run 5"):
        migrate_access_log(raw_log, catalog, store, run_no=4)


def test_stop_on_failure_aborts_both_jobs(table, catalog, store):
    rows = [(1, "main", 1, access_line()), (2, "main", 2, access_line(BROKEN_AGENT))]
    raw_log = table("access_log", rows)
    lines = table("forensic_log", [("a.log", 0, forensic_line(1, BROKEN_AGENT))])
    for job, source in ((migrate_access_log, raw_log), (ingest_forensic_log, lines)):
        with pytest.raises(LookupFailedError, match="Detection failed"):
            job(source, catalog, store, stop_on_failure=True)
    assert (
        not store.exists()
        and read_saved_positions(store) == read_saved_positions(store, FILES) == {}
    )


@pytest.mark.parametrize(
    "wrong",
    [{"delay": -1}, {"capabilities": ["Brand Name"]}, {"capabilities": ["status"]}],
)
def test_invalid_settings_are_rejected_before_store_is_created(
    table, catalog, store, wrong
):
    with pytest.raises(ValueError):
        migrate_access_log(table("access_log", []), catalog, store, **wrong)
    assert not store.location.exists()


def test_concurrent_run_is_rejected(table, catalog, store):
    with exclusive(store.location), pytest.raises(AlreadyRunningError):
        migrate_access_log(table("access_log", []), catalog, store)


def test_active_lease_is_renewed_and_stale_lease_expires(store, tmp_path):
    with exclusive(store.location, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunningError), exclusive(
            store.location, lease_seconds=2
        ):
            pass
    stale_lease = tmp_path / "destination" / "_leases" / "run-killed"
    stale_lease.touch()
    os.utime(stale_lease, (0, time.time() - LEASE_SECONDS - 5))
    with exclusive(store.location):
        assert stale_lease.exists()


def test_forensic_ingest_resumes_appended_files_after_crash(
    catalog, store, tmp_path, monkeypatch
):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()

    def append(name: str, text: str) -> None:
        with (log_dir / name).open("ab") as file:
            file.write(text.encode())

    def crash(*_):
        raise SimulatedCrash

    append("a.log", f"{forensic_line(1)}\r\n-id1\nnoise\n{forensic_line(2)[:20]}")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LogStore, "save_progress", crash)
        ingest_forensic_log(str(log_dir), catalog, store)
    append("a.log", f"{forensic_line(2)[20:]}\n{forensic_line(3, BROKEN_AGENT)}\n")
    append("b.log", f"{forensic_line(4)}\n")

    for _ in range(2):
        ingest_forensic_log(str(log_dir), catalog, store)
        stored_lines = sorted(
            payload["raw_line"] for payload in read_payloads(store.records)
        )
        assert stored_lines == [forensic_line(1), forensic_line(2), forensic_line(4)]
        reasons = [payload["reason"] for payload in read_payloads(store.rejected)]
        assert reasons == ["malformed", "lookup_failed"]
        assert read_saved_positions(store, FILES) == {
            str(log_dir / "a.log"): 5,
            str(log_dir / "b.log"): 1,
        }


def test_headers_cannot_overwrite_payload_fields(table, catalog, store):
    line = forensic_line(1) + "|device_id:forged|A:1|A:2"
    lines = table("forensic_log", [("a.log", 0, line)])
    ingest_forensic_log(lines, catalog, store, capabilities=[])
    assert read_payloads(store.records) == [
        {
            "forensic_id": "+id1",
            "request": "GET /1 HTTP/1.1",
            "useragent": PHONE_AGENT,
            "raw_line": line,
            "outcome": "matched",
            "device_id": "acme_a1",
            "header.Host": "site.example",
            "header.User-Agent": PHONE_AGENT,
            "header.device_id": "forged",
            "header.A": "2",
        }
    ]
    envelope = collect_tuples(store.records.read(), "host", "source", "sourcetype")
    assert envelope == [("site.example", "a.log", "mod_log_forensic")]


def test_forensic_retry_is_idempotent_and_matches_direct_ingest(
    spark, table, catalog, store, tmp_path
):
    raw_lines = [
        forensic_line(1, BROKEN_AGENT) + "|Last:x\r\r",
        "noise",
        forensic_line(3),
    ]
    lines = table(
        "forensic_log",
        [("a.log", *numbered_line) for numbered_line in enumerate(raw_lines)],
    )
    fixed_catalog = table(
        "agent_catalog", [(BROKEN_AGENT, {"device_id": "mended"}, None)]
    )
    reference_store = LogStore(spark, str(tmp_path / "direct"))
    ingest_forensic_log(lines, fixed_catalog, reference_store)
    ingest_forensic_log(lines, catalog, store)
    for _ in range(2):
        forensic_log.retry_failed_lookups(fixed_catalog, store)
        assert (
            collect_tuples(store.records.read())[:-1]
            == collect_tuples(reference_store.records.read())[:1]
        )
        assert [payload["reason"] for payload in read_payloads(store.rejected)] == [
            "malformed"
        ]
        assert read_saved_positions(store, FILES) == {"a.log": 3}


def test_unknown_agents_are_resolved_once_and_resolver_failure_writes_nothing(
    spark, table, catalog, store, tmp_path
):
    raw_log = table(
        "access_log", [(n, "main", n, access_line(UNKNOWN_AGENT)) for n in (1, 2)]
    )
    catalog_store = CatalogStore(spark, str(tmp_path / "catalog")).start_from(catalog)
    resolver_calls = []
    rules = RuleSet(table("detection_rules", [(1, "Unheard", {"device_id": "found"})]))

    def failing_resolver(_):
        raise SimulatedCrash

    def resolve(agents):
        resolver_calls.append(collect_tuples(agents))
        return classify_agents(agents, rules)

    with pytest.raises(SimulatedCrash):
        migrate_access_log(
            raw_log, AutoRefreshCatalog(catalog_store, failing_resolver), store
        )
    assert not store.exists() and catalog_store.read().count() == catalog.count()
    for _ in range(2):
        migrate_access_log(raw_log, AutoRefreshCatalog(catalog_store, resolve), store)
        assert [payload["device_id"] for payload in read_payloads(store.records)] == [
            "found"
        ] * 2
    assert resolver_calls == [[(UNKNOWN_AGENT,)]]


def test_backfill_rerun_after_crash_matches_fresh_ingest(
    spark, table, catalog, store, tmp_path, monkeypatch
):
    raw_log = table(
        "access_log", [(1, "main", 1, access_line()), (2, "main", 2, access_line("?"))]
    )
    lines = table("forensic_log", [("a.log", 0, forensic_line(1))])
    reference_store = LogStore(spark, str(tmp_path / "fresh"))
    target_capabilities = ["input_kind", "brand_name"]
    for destination, capabilities in (
        (store, ["brand_name", "is_tablet"]),
        (reference_store, target_capabilities),
    ):
        migrate_access_log(raw_log, catalog, destination, capabilities=capabilities)
        ingest_forensic_log(lines, catalog, destination, capabilities=capabilities)
    move_to = Location.move_to

    def move_or_crash(source, target):
        if "/revised/" in source.path:
            raise SimulatedCrash
        return move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", move_or_crash)
        backfill_capabilities(catalog, store, target_capabilities)
    failing_catalog = table("agent_catalog", [(PHONE_AGENT, None, "Timed out")])
    run_no = backfill_capabilities(failing_catalog, store, target_capabilities)
    assert collect_tuples(store.records.read()) == collect_tuples(
        reference_store.records.read()
    )
    assert (read_saved_positions(store), read_saved_positions(store, FILES)) == (
        {"main": 2},
        {"a.log": 1},
    )
    assert not (
        tmp_path / "destination" / "runs" / f"run_no={run_no}" / "superseded"
    ).exists()


def test_backfill_excludes_most_existing_payloads_from_lookup(
    table, catalog, store, monkeypatch
):
    raw_log = table(
        "access_log", [(n, "main", n, access_line()) for n in range(1, 5_001)]
    )
    migrate_access_log(raw_log, catalog, store, capabilities=["is_tablet"])
    payload_row_counts = []
    lookup_parsed = log_backfill.lookup_parsed

    def lookup_spy(df, *args):
        if "payload" in df.schema.simpleString():
            payload_row_counts.append(df.count())
        return lookup_parsed(df, *args)

    monkeypatch.setattr(log_backfill, "lookup_parsed", lookup_spy)
    backfill_capabilities(catalog, store, ["brand_name"])
    payloads = [json.loads(row.payload) for row in store.records.read().collect()]
    assert len(payloads) == 5_000 and sum(payload_row_counts) < 100
    assert all(
        "brand_name" in payload and "is_tablet" not in payload for payload in payloads
    )
