"""Test reports against manually calculated results on small datasets."""

import pytest

from devicetrail.queries import QUERIES
from tests.samples import (
    CATALOG,
    PHONE_AGENT,
    PHONE_CAPABILITIES,
    UNKNOWN_AGENT,
    access_line,
    timestamp_at,
    collect_tuples,
    video_event,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[tuple]) -> list[tuple]:
        for table_name, rows in ({"agent_catalog": CATALOG} | tables).items():
            write_table(tmp_path, table_name, rows)
        return collect_tuples(QUERIES[name](spark, str(tmp_path)))

    return run_query


def access_log(*lines: str) -> list[tuple]:
    return [(line_id, "site", 0, line) for line_id, line in enumerate(lines)]


def test_robot_peak_rate_uses_sliding_sixty_second_window(run):
    robot_lines = [
        access_line("bot", second, f"/{second % 2}?{second}")
        for second in (0, 50, 61, 109, 110)
    ]
    catalog = [("bot", {"device_id": "crawler", "is_robot": "TRUE"}, None)]
    log_rows = access_log(*robot_lines, *[access_line(UNKNOWN_AGENT)] * 3, "noise")
    assert run("robot_activity", access_log=log_rows, agent_catalog=catalog) == [
        ("site", "crawler", 5, 1, 2, 25, 5 / 8, 3)
    ]


def test_upgrades_and_downgrades_follow_event_time(run):
    def make_catalog_row(version: str) -> tuple:
        return (
            version,
            {"device_id": "a1", "device_os": "Handix", "device_os_version": version},
            "",
        )

    observations = [(30, "10"), (0, "9"), (10, "10"), (20, "9")]
    events = [
        video_event(event_id, second, user_agent=agent)
        for event_id, (second, agent) in enumerate(observations)
    ]
    events += [
        events[0],
        video_event(9, 5, user_agent="10", x_forwarded_for="192.0.2.2"),
    ]
    catalog = [make_catalog_row("9"), make_catalog_row("10")]
    assert run("os_upgrade_paths", video_events=events, agent_catalog=catalog) == [
        ("Handix", "10", "9", 1, 1),
        ("Handix", "9", "10", 2, 1),
    ]


def test_referrer_chain_breaks_on_different_visitor_or_gap_over_thirty_minutes(run):
    search_url = "https://search.example/q"
    site_url = "https://site.example"
    log_rows = access_log(
        access_line(PHONE_AGENT, 0, "/a", search_url),
        access_line(PHONE_AGENT, 10, "/b?x", f"{site_url}/a"),
        access_line(PHONE_AGENT, 1_810, "/c", f"{site_url}/b?x"),
        access_line(PHONE_AGENT, 1_811, "/d", f"{site_url}/b?x"),
        access_line(UNKNOWN_AGENT, 20, "/e", f"{site_url}/a"),
    )
    assert run("referrer_chain_landings", access_log=log_rows) == [
        (0, 0, search_url, 0, "Smartphone"),
        (1, 0, search_url, 1, "Smartphone"),
        (2, 0, search_url, 2, "Smartphone"),
        (3, 3, f"{site_url}/b?x", 0, "Smartphone"),
        (4, 4, f"{site_url}/a", 0, ""),
    ]


def test_prefix_match_requires_at_least_twenty_characters(run):
    agents = [
        f"{PHONE_AGENT[:19]}!",
        f"{PHONE_AGENT[:20]}!",
        f"{PHONE_AGENT}.1",
        PHONE_AGENT,
    ]
    events = [
        video_event(event_id, 0, user_agent=agent)
        for event_id, agent in enumerate(agents)
    ]
    assert run("longest_prefix_lookup", video_events=events) == [
        (agents[0], None, None, None),
        (agents[1], 20, PHONE_AGENT, "acme_a1"),
        (agents[2], len(PHONE_AGENT), PHONE_AGENT, "acme_a1"),
    ]


def test_key_inventory_compares_numbers_as_text(run):
    messages = [
        (1, timestamp_at(0), '[{"v":13.1},{"v":13.10},{"v":"13.10"},{"v":null},{}]')
    ]
    ((*key_stats, _, is_typed),) = run("event_key_inventory", event_messages=messages)
    assert (key_stats, is_typed) == (["v", 4, 0.8, 1, 2], False)


def test_catalog_validation_reports_each_issue_and_skips_failed_lookups(run):
    invalid_values = {
        "device_id": "",
        "brand_name": None,
        "is_robot": "1",
        "resolution_width": "7.0",
    }
    catalog = [
        ("sound", PHONE_CAPABILITIES, ""),
        ("failed", None, "Timed out"),
        ("bare", {}, None),
    ]
    catalog.append(("flawed", PHONE_CAPABILITIES | invalid_values, None))
    assert run("catalog_validation", agent_catalog=catalog) == [
        ("bare", "no_answer", "", None),
        ("flawed", "bad_flag", "is_robot", "1"),
        ("flawed", "bad_resolution", "resolution_width", "7.0"),
        ("flawed", "empty_id", "device_id", ""),
        ("flawed", "missing", "brand_name", None),
    ]
