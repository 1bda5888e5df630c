"""Compare the parsers with Python's standard library on randomly corrupted synthetic input."""

import io
import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, length, unix_seconds

from devicetrail.functions.headers import HEADER_LIST_TYPE
from devicetrail.functions.logs import (
    ACCESS_FIELDS,
    COMBINED_FORMAT,
    parse_request_time,
)
from devicetrail.operators.events import (
    explode_buffered_objects,
    explode_messages,
    explode_objects,
    project_events,
    with_ingest_time,
)
from devicetrail.operators.headers import explode_headers, normalize_headers
from devicetrail.operators.logs import parse_access_log, parse_forensic_log
from tests.awkward import BOM, MALFORMED_MESSAGES
from tests.samples import START_TIME, access_line, make_df, collect_tuples


def make_corrupted_copies(text: str, fragments: list[str], count: int) -> list[str]:
    rng = random.Random(1)
    copies = []
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:position]
                + rng.choice(fragments)
                + corrupted[position + rng.randrange(3) :]
            )
        copies.append(corrupted)
    return copies


def make_text_df(spark, texts: list[str | None]):
    return make_df(spark, "id int, text string", list(enumerate(texts)))


def test_messages_are_parsed_as_strict_json(spark):
    valid_json = '[{"a":"x","b":null},{},{"c":"\\"]}"}]'
    texts = [valid_json, BOM + valid_json, *MALFORMED_MESSAGES]
    texts += make_corrupted_copies(
        valid_json, [*'[]{},:"\\ ', "", "{}", "],[", "null", "/**/"], 5_000
    )

    expected = []
    for row_id, text in enumerate(texts):
        try:
            events = json.loads(text.removeprefix(BOM))
        except ValueError:
            events = None
        if isinstance(events, list) and all(
            isinstance(event, dict) for event in events
        ):
            expected += [
                (row_id, event_no, [*event], None)
                for event_no, event in enumerate(events, 1)
            ]
        else:
            expected.append((row_id, None, None, text))

    parsed = explode_messages(make_text_df(spark, texts), "text", on_malformed="keep")
    header_names = array_distinct("headers.header_name")
    assert (
        collect_tuples(parsed.select("id", "event_no", header_names, "unreadable_text"))
        == expected
    )


def test_non_string_values_are_kept_as_json_text(spark):
    text = '[{"n": 12, "flag": true, "nested": {"a": [1, "b"]}, "none": null, "e": "\\u00e9"}]'
    fields = explode_headers(explode_messages(make_text_df(spark, [text]), "text"))
    assert dict(collect_tuples(fields, "header_name", "header_value")) == {
        "n": "12",
        "flag": "true",
        "nested": '{"a":[1,"b"]}',
        "none": None,
        "e": "é",
    }


def test_number_formatting_is_preserved(spark):
    literals = [
        "13.10",
        "1e3",
        "12345678.5",
        "1e400",
        "-0",
        "0.1" + "23" * 20,
        "[1.50]",
    ]
    literals += ['{"2.0":[-1E+2,"3.0"]}']
    members = ",".join(f'"{index}": {value}' for index, value in enumerate(literals))
    event = f'{{"text": "a \\": 1.0, {"b" * 100_000}",{members}}}'
    expected = [(['a ": 1.0, ' + "b" * 100_000, *literals],)]
    malformed = ['[{"a":1.0,2:3}]', '[{"a":01.0}]']
    for parsed in (
        explode_messages(make_text_df(spark, [f"[{event}]", *malformed]), "text"),
        explode_objects(make_text_df(spark, [event]), "text"),
    ):
        assert collect_tuples(parsed, "headers.header_value") == expected


def test_object_parsing_is_independent_of_buffer_size(spark):
    valid_objects = '{"a":"x}\\u00e9","b":[true,-1.5e3]} \n{"c":{"d":null}}{}'
    text_df = make_text_df(
        spark, make_corrupted_copies(valid_objects * 3, [*'{}":\\ ', ""], 500)
    )

    def parse_with_buffer(buffer_chars: int) -> tuple[list, list]:
        parsed = explode_buffered_objects(text_df, "text", io.StringIO, buffer_chars)
        unparsed_lengths = parsed.groupBy("id").agg(F.sum(length("unreadable_text")))
        return collect_tuples(
            parsed.filter("event_no > 0"), "id", "event_no", "headers"
        ), collect_tuples(unparsed_lengths)

    assert parse_with_buffer(3) == parse_with_buffer(10_000)


def test_malformed_messages_can_fail_the_job(spark):
    assert (
        explode_messages(make_text_df(spark, ["[{}]", "[]"]), "text", "fail").count()
        == 1
    )
    with pytest.raises(PySparkException, match="not a JSON array of objects: oops"):
        explode_messages(
            make_text_df(spark, ["[{}]", "oops"]), "text", "fail"
        ).collect()
    with pytest.raises(ValueError, match="on_malformed"):
        explode_messages(make_text_df(spark, []), "text", "ignore")


def test_object_parsing_stops_at_first_invalid_object(spark):
    texts = [
        f'{BOM}{{"a":"}}{{"}}{{"b":{{}}}}\r\n {{}}\n',
        '{"a":1},{"b":2}',
        '{"a":NaN}',
        "",
        "{",
    ]
    parsed = explode_objects(make_text_df(spark, texts), "text")
    assert collect_tuples(
        parsed, "id", "event_no", "headers.header_value", "unreadable_text"
    ) == [
        (0, 1, ["}{"], None),
        (0, 2, ["{}"], None),
        (0, 3, [], None),
        (1, None, None, ',{"b":2}'),
        (1, 1, ["1"], None),
        (2, None, None, '{"a":NaN}'),
        (4, None, None, "{"),
    ]


def test_typed_events_match_keys_exactly_and_keep_last_value(spark):
    text = '[{"Event":"a","Event":"b","user-agent":"x","Video-id":null,"Video_id":"v"}]'
    typed_events = project_events(explode_messages(make_text_df(spark, [text]), "text"))
    assert collect_tuples(typed_events, "event_name", "user_agent", "video_id") == [
        ("b", None, "v")
    ]


def test_ingest_time_uses_given_timestamp_or_current_time(spark):
    def get_ingest_time_row(timestamp):
        df = with_ingest_time(spark.range(1), timestamp)
        return df.select(unix_seconds("ingest_time")).first()

    assert get_ingest_time_row(START_TIME)[0] == START_TIME.timestamp()
    assert get_ingest_time_row(None)[0] == pytest.approx(
        datetime.now(UTC).timestamp(), abs=60
    )
    with pytest.raises(ValueError, match="time zone"):
        get_ingest_time_row(START_TIME.replace(tzinfo=None))


def test_access_log_parsing_matches_python_regex(spark):
    fragments = [
        '"',
        '" "',
        " ",
        "\t",
        "\n",
        "\r",
        "\x0b",
        "\x85",
        "\xa0",
        "]",
        "[",
        '] "',
        "$1",
        "",
    ]
    lines = make_corrupted_copies(access_line(agent="A/1 (b)"), fragments, 5_000)
    pattern = re.compile(COMBINED_FORMAT, re.ASCII)
    matches = enumerate(map(pattern.fullmatch, lines))
    expected = [(row_id, *match.groups()) for row_id, match in matches if match]
    assert 1_000 < len(expected) < 4_000
    parsed = parse_access_log(make_text_df(spark, lines), "text")
    assert collect_tuples(parsed, "id", *ACCESS_FIELDS) == expected


def test_invalid_or_malformed_request_times_parse_to_null(spark):
    invalid_times = [
        "29/Feb/2025:00:00:00 +0000",
        "09/Mar/2025:24:00:00 +0000",
        "9/Mar/2025:00:00:00 +0000",
        "09/MAR/2025:00:00:00 +0000",
        "09/Mar/0000:00:00:00 +0000",
        "09/Mar/2025:00:00:00",
        None,
    ]
    times_df = make_text_df(spark, ["08/Mar/2025:18:30:00 -0530", *invalid_times])
    rows = collect_tuples(
        times_df.select("id", unix_seconds(parse_request_time(col("text"))))
    )
    assert [seconds for _, seconds in rows] == [START_TIME.timestamp()] + [None] * len(
        invalid_times
    )


def test_forensic_log_parsing_preserves_colons_in_values(spark):
    lines = [
        "+a:1|GET /x:y|Host:h:80|junk|user-agent:low|User-Agent:\r",
        "-a:1",
        "noise",
        "+b|",
    ]
    parsed = parse_forensic_log(make_text_df(spark, lines), "text")
    assert collect_tuples(
        parsed, "forensic_id", "request", "host", "useragent", "headers.header_name"
    ) == [
        ("+a:1", "GET /x:y", "h:80", "", ["Host", "user-agent", "User-Agent"]),
        ("+b", "", "-", None, []),
    ]


def test_normalizing_large_header_list_deduplicates_and_is_idempotent(spark):
    headers = [(f"{'Hh'[i % 2]}{i // 2}", str(i)) for i in range(40_000)]
    normalized = normalize_headers(
        make_df(spark, f"headers {HEADER_LIST_TYPE}", [(headers,)]), counted=True
    )
    expected = sorted((f"h{i}", str(2 * i + 1)) for i in range(20_000))
    assert collect_tuples(explode_headers(normalized)) == [
        (*entry, 2) for entry in expected
    ]
    assert collect_tuples(explode_headers(normalize_headers(normalized))) == expected
