"""Test sources and sinks against real files."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, spark_partition_id

from devicetrail.filesystem import Location, publishing
from devicetrail.functions.capabilities import TEXT_CAPABILITIES, STANDARD_CAPABILITIES
from devicetrail.functions.times import DAY, HOUR
from devicetrail.jobs.log_store import PROGRESS_SCHEMA
from devicetrail.sinks.files import write_csv
from devicetrail.sinks.tables import AppendTable, TimePartitionedTable, SnapshotTable
from devicetrail.sources.capability_csv import read_capability_csv
from devicetrail.sources.event_files import read_whole_files
from devicetrail.sources.log_files import read_line_table, read_log_files
from devicetrail.sources.tables import SCHEMAS, scan_raw_log
from tests.samples import timestamp_at, make_df, collect_tuples


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


@pytest.mark.parametrize("range_bytes", [3, 64, 1 << 20])
def test_log_line_numbers_are_independent_of_split_size(spark, tmp_path, range_bytes):
    rng = random.Random(1)
    fragments = ["", "a", "é砚", "\r", "x" * 150]
    files = {
        name: ["".join(rng.choices(fragments, k=2)) for _ in range(60)]
        for name in ("a b", "%20+[1]")
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "empty").touch()
    (tmp_path / "folder").mkdir()

    empty_progress = make_df(spark, PROGRESS_SCHEMA, [])
    unread = read_log_files(
        spark, str(tmp_path), empty_progress, min_range_bytes=range_bytes
    )
    assert collect_tuples(unread.lines) == sorted(
        (str(tmp_path / name), *line)
        for name in files
        for line in enumerate(files[name], 1)
    )
    assert collect_tuples(unread.reached) == sorted(
        (str(tmp_path / name), 60, (tmp_path / name).stat().st_size) for name in files
    )


@pytest.mark.parametrize(
    ("saved", "closed", "lines", "reached"),
    [
        ((1, None), False, [(2, "two"), (3, "\N{REPLACEMENT CHARACTER}")], [(3, 10)]),
        ((40, 8), True, [(41, "\N{REPLACEMENT CHARACTER}"), (42, "half")], [(42, 14)]),
        ((3, 10), False, [], []),
        ((9, None), True, [], []),
    ],
    ids=[
        "by lines",
        "by bytes without reading the rest",
        "open last line",
        "beyond the end",
    ],
)
def test_log_reader_resumes_from_saved_offset(
    spark, tmp_path, saved, closed, lines, reached
):
    file = tmp_path / "live.log"
    # The third line is deliberately invalid UTF-8, and the fourth has no trailing newline.
    file.write_bytes(b"one\ntwo\n\xff\nhalf")
    progress = make_df(spark, PROGRESS_SCHEMA, [(str(file), *saved)])
    unread = read_log_files(spark, str(file), progress, closed=closed)
    assert collect_tuples(unread.lines, "line_no", "raw_line") == lines
    assert collect_tuples(unread.reached, "saved_position", "read_until") == reached


def test_consumed_blocks_of_a_line_table_are_not_shuffled(spark, table):
    lines = table(
        "forensic_log",
        [(source, 100 * n, f"{n + 1}") for source in "ab" for n in range(2_000)],
    )
    progress = make_df(spark, PROGRESS_SCHEMA, [("a", 1_995, None), ("b", 2_000, None)])
    unread = read_line_table(lines, progress).lines
    assert collect_tuples(unread) == [("a", n, str(n)) for n in range(1_996, 2_001)]
    plan = spark._jvm.PythonSQLUtils.explainString(
        unread._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 100


def test_read_whole_files_preserves_names_and_contents(spark, tmp_path):
    files = {"a b+c%20.json": "[\r\n]\n", "é.json": "砚", "empty.json": ""}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert dict(collect_tuples(read_whole_files(spark, str(tmp_path)))) == files


def test_scan_raw_log_supports_catalog_tables(spark, table):
    table("access_log", [(1, "main", 5, "line")]).createTempView("stored_lines")
    assert collect_tuples(scan_raw_log(spark, "table:stored_lines")) == [
        (1, "main", 5, "line")
    ]
    with pytest.raises(FileNotFoundError):
        scan_raw_log(spark, "table:missing")


def test_csv_round_trip_preserves_arbitrary_text(spark, location):
    rng = random.Random(1)
    fragments = [
        *"\",\\#' \t\r\n\0é砚a",
        "\r\n",
        '""',
        "null",
        "\N{BYTE ORDER MARK}",
        "13.10",
    ]
    null_padding = [None] * (len(STANDARD_CAPABILITIES) - len(TEXT_CAPABILITIES))
    rows = [
        (
            record_id,
            *(
                "".join(rng.choices(fragments, k=rng.randint(1, 3)))
                for _ in TEXT_CAPABILITIES
            ),
        )
        for record_id in range(1_000)
    ]
    records = make_df(
        spark, SCHEMAS["capability_records"], [(*row, *null_padding) for row in rows]
    )
    write_csv(records, location.path)
    reloaded = read_capability_csv(spark, location.path)
    assert (
        collect_tuples(
            reloaded.select(col("record_id").cast("int"), *TEXT_CAPABILITIES)
        )
        == rows
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_is_read_by_column_name(spark, tmp_path, line_breaks):
    raw_values = {"is_tablet": "True", "resolution_width": "0720", "device_id": "007"}
    columns = ["extra", *reversed(STANDARD_CAPABILITIES)]
    lines = [
        ",".join(columns),
        ",".join(raw_values.get(column, "") for column in columns),
        "",
    ]
    (tmp_path / "records.csv").write_bytes("\r\n".join(lines).encode())
    records = read_capability_csv(spark, str(tmp_path), line_breaks)
    assert collect_tuples(records, *raw_values, "brand_name") == [
        (True, 720, "007", None)
    ]


def test_csv_is_splittable_unless_it_has_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    file = tmp_path / "records.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    empty_fields = "," * (len(STANDARD_CAPABILITIES) - 1)
    file.write_text(",".join(STANDARD_CAPABILITIES) + f'\n"a,""b"{empty_fields}' * 500)
    records = read_capability_csv(session, str(file), line_breaks=False)
    assert collect_tuples(records, STANDARD_CAPABILITIES[0]) == [('a,"b',)] * 500
    assert records.select(spark_partition_id()).distinct().count() > 3

    file.write_text(f'{file.read_text()}\n"two\nlines"{empty_fields}')
    with pytest.raises(ValueError, match="line break"):
        read_capability_csv(session, str(file), line_breaks=False)


def test_csv_missing_required_columns_is_rejected(spark, tmp_path):
    (tmp_path / "records.csv").write_text("device_id\nx\n")
    with pytest.raises(ValueError, match="lacks the columns complete_device_name"):
        read_capability_csv(spark, str(tmp_path))


@pytest.mark.parametrize("names", [[], ["only"], ["a b", "é,=%20", "two\nlines"]])
def test_location_lists_directory_entries(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).touch()
    assert sorted(Location(spark, str(tmp_path)).names()) == sorted(names)
    assert Location(spark, str(tmp_path / "missing")).names() == []


def test_batch_writes_are_idempotent_and_atomic(spark, location, tmp_path):
    table = AppendTable(location, "id bigint")
    table.write(0, spark.range(2))
    table.write(0, spark.range(9))
    with pytest.raises(PySparkException):
        table.write(1, spark.range(9).select(expr("1 div (id - 8) AS id")))
    assert collect_tuples(table.read()) == [(0,), (1,)]
    assert [entry.name for entry in (tmp_path / "table").iterdir()] == ["batch_no=0"]


def test_retention_deletes_only_old_snapshots_from_current_run(spark, location):
    SnapshotTable(location, "id bigint").write(0, spark.range(0, 1))
    table = SnapshotTable(location, "id bigint", versions_kept=2)
    for batch_no in (1, 2, 3):
        table.write(batch_no, spark.range(batch_no, batch_no + 1))
    assert table.numbers() == [0, 2, 3]
    assert (collect_tuples(table.read()), collect_tuples(table.read(before=3))) == (
        [(3,)],
        [(2,)],
    )


def test_batch_overwrites_only_affected_time_partitions(spark, location):
    schema = "id int, time timestamp"
    table = TimePartitionedTable(location, schema, SnapshotTable, "time", HOUR)
    partitions = table.write(
        0,
        make_df(
            spark,
            schema,
            [
                (1, timestamp_at(0)),
                (2, timestamp_at(HOUR)),
                (3, timestamp_at(2 * HOUR)),
            ],
        ),
    )
    table.write(
        1, make_df(spark, schema, [(4, timestamp_at(HOUR + 5))]), periods=partitions[2:]
    )
    assert collect_tuples(table.read(), "id") == [(1,), (4,)]
    assert collect_tuples(table.read(partitions[1:], before=1), "id") == [(2,), (3,)]
    with pytest.raises(ValueError, match="periods of 86400 seconds"):
        TimePartitionedTable(location, schema, SnapshotTable, "time", DAY)


def test_existing_output_is_not_overwritten(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError), publishing(Location(spark, str(tmp_path))):
        pass
    assert (tmp_path / "precious").read_text() == "keep"
