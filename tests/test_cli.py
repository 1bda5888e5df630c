"""End-to-end tests for the CLI commands."""

import json
import shlex

import pytest

from devicetrail.catalog.store import read_catalog
from devicetrail.cli import parser
from devicetrail.cli.commands import COMMANDS
from tests.samples import (
    PHONE_AGENT,
    access_line,
    forensic_line,
    read_output_lines,
    make_message,
    collect_tuples,
    write_table,
)


@pytest.fixture
def run(spark, test_data, catalog_path, tmp_path, monkeypatch):
    """Return a CLI runner that expands $T (temp directory), $D (data directory) and $C (catalog)."""
    monkeypatch.setattr(parser, "build_session", lambda _: spark)
    placeholders = {
        "$T": str(tmp_path),
        "$D": str(test_data / "sf0.001"),
        "$C": catalog_path,
    }

    def run_command(line: str, status: int = 0) -> None:
        for placeholder, path in placeholders.items():
            line = line.replace(placeholder, shlex.quote(path))
        assert parser.main(shlex.split(line)) == status

    return run_command


@pytest.fixture
def rows_at(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name)).count()


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        parser.main([command, "--help"])
    assert (
        exc_info.value.code == 0 and f"devicetrail {command}" in capsys.readouterr().out
    )


def test_query_reads_arguments_from_file(run, rows_at, tmp_path, capsys):
    (tmp_path / "arguments").write_text("query\n--name=requests_per_brand\n")
    run("@$T/arguments --tables $D")
    assert "request_share" in capsys.readouterr().out
    run("@$T/arguments --tables $D --output $T/out")
    assert rows_at("out") > 0


def test_generates_csv_reports_from_text_lines(run, tmp_path):
    options = "--text-lines --source $T/lines --catalog $C --output $T/out"
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "first").write_text(make_message(PHONE_AGENT, PHONE_AGENT))
    run(f"stream --job devices --catch-up {options}")
    run("csv-reports --source $T/out/evs_records --output $T/out/reports")
    report = tmp_path / "out" / "reports" / "os_counts.csv"
    assert report.read_text() == "OS,Count\nHandix,2\n"

    (tmp_path / "lines" / "second").write_text(make_message(PHONE_AGENT))
    run(f"message-reports {options}")
    assert report.read_text() == "OS,Count\nHandix,3\n"


def test_access_and_forensic_logs_share_destination(run, tmp_path, capsys):
    (tmp_path / "forensic.log").write_text(forensic_line(1))
    run(
        "migrate-access-log --source $D/access_log.parquet --catalog $C --destination $T/logs"
    )
    run(
        "ingest-forensic-log --source $T/forensic.log --catalog $C --destination $T/logs --closed"
        " --capabilities form_factor is_mobile"
    )
    run("retry-failed-lookups --catalog $C --destination $T/logs")
    run("retry-failed-lookups --catalog $C --destination $T/logs --log forensic")
    run(
        "backfill-capabilities --catalog $C --destination $T/logs --capabilities form_factor"
    )
    run("summarize-logs --destination $T/logs")
    stdout = capsys.readouterr().out
    assert "enriched_access_combined" in stdout and "Smartphone" in stdout


def test_migrates_only_selected_indexes(spark, run, tmp_path):
    write_table(
        tmp_path, "access_log", [(n, f"index{n}", 1, access_line()) for n in range(3)]
    )
    path_options = "--source $T/access_log.parquet --catalog $C --destination $T/logs"
    run(f"migrate-access-log {path_options} --indexes index0 index2")
    records = spark.read.parquet(str(tmp_path / "logs" / "records"))
    assert collect_tuples(records, "origin") == [("index0",), ("index2",)]


def test_event_file_commands(run, tmp_path):
    (tmp_path / "array").write_text(make_message(PHONE_AGENT))
    (tmp_path / "objects").write_text(make_message(PHONE_AGENT)[1:-1] * 2)
    run(
        "ingest-event-files --source $T/array --output $T/typed --clock 2025-04-01T02:00+02:00"
    )
    run("enrich-event-files --source $T/array --catalog $C --output $T/ascii")
    run("enrich-event-objects --source $T/objects --catalog $C --output $T/enriched")
    assert json.loads(*read_output_lines(tmp_path / "typed"))["ingest_time"].startswith(
        "2025-04-01T00:00"
    )
    assert (
        len(read_output_lines(tmp_path / "ascii")),
        len(read_output_lines(tmp_path / "enriched")),
    ) == (1, 2)


def test_attribute_commands(run, rows_at):
    options = "--source $D/flow_records.parquet --catalog $C --prefix http.headers."
    options += " --device-headers X-Original-User-Agent User-Agent"
    run(f"route-attributes {options} --output $T/batch")
    run(f"stream --job attributes --catch-up {options} --output $T/stream")
    assert rows_at("batch/success") == rows_at("stream/success") > 0


def test_stream_with_custom_partition_period(run, rows_at, tmp_path):
    path_options = "--source $D/video_events.parquet --catalog $C --output $T/out"
    run(f"stream --job deduplicate --catch-up --period-seconds 864000 {path_options}")
    assert rows_at("out/events") > 0 and list(
        tmp_path.glob("out/events/period_864000s=*")
    )


def test_quarantine(run, rows_at):
    run(
        "quarantine --access $D/access_log.parquet --forensic $D/forensic_log.parquet"
        " --messages $D/event_messages.parquet --output $T/out"
    )
    assert rows_at("out/accepted") > rows_at("out/quarantine") > 0


def test_catalog_lifecycle(spark, run, rows_at, tmp_path):
    events_option = "--events $D/video_events.parquet"
    updates_option = "--updates $D/catalog_updates.parquet"
    run("induce-rules --catalog $D/agent_catalog.parquet --output $T/rules")
    run(
        f"refresh-catalog --store $T/catalog {events_option} --rules $T/rules --failed-too"
    )
    run(f"store-events {events_option} --catalog $T/catalog --table $T/events")
    run(f"upsert-catalog --store $T/catalog {updates_option}")
    run(f"backfill --table $T/events {updates_option} --output $T/changes")
    assert (
        read_catalog(spark, str(tmp_path / "catalog")).count() > 0
        and rows_at("changes") > 0
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("ingest-event-files --source $T/none --output $T/out", "none does not exist"),
        (
            "ingest-forensic-log --source $T/no --catalog $C --destination $T/out",
            "does not exist",
        ),
        (
            "migrate-access-log --source $T/none --catalog $C --destination $T/out",
            "does not exist",
        ),
        (
            "route-attributes --source $T --catalog $C --output $T/out",
            "set a header prefix",
        ),
        (
            "refresh-catalog --store $T/out --events $T",
            "either --rules or --service-url",
        ),
        (
            "refresh-catalog --store $T/out --events $T --service-url nowhere",
            "no HTTP address",
        ),
        (
            "stream --job sessions --text-lines --source $T --catalog $C --output $T/out",
            "text",
        ),
        (
            "detect-requests --requests $T --service-url nowhere --output $T/out",
            "no HTTP address",
        ),
        (
            "ingest-forensic-log --source $T --catalog $C --destination $T/out --rules $C",
            "store",
        ),
        ("enrich-event-files --source $C --catalog $C --output $T", "already exists"),
    ],
)
def test_invalid_arguments_fail_without_writing_output(
    run, tmp_path, capsys, line, complaint
):
    run(line, status=1)
    assert complaint in capsys.readouterr().err and not (tmp_path / "out").exists()
