"""Column expressions for playback events, as raw JSON and in the typed schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    nvl2,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    transform_values,
    trim,
    when,
    xxhash64,
)

from devicetrail.functions.expressions import evaluate_once
from devicetrail.functions.headers import DEVICE_HEADERS, LONG_ALLOW_LIST
from devicetrail.functions.text import BYTE_ORDER_MARK, first_non_empty, strip_prefix
from devicetrail.functions.times import add_seconds

# Maps each typed event column to its source JSON key.
TYPED_COLUMN_KEYS = {
    "event_name": "Event",
    "video_id": "Video-id",
    "user_agent": "User-Agent",
    "x_operamini_phone_ua": "X-Operamini-Phone-Ua",
    "x_ucbrowser_device_ua": "X-Ucbrowser-Device-Ua",
    "x_forwarded_for": "X-Forwarded-For",
    "clientip": "Clientip",
    "accept": "Accept",
    "accept_language": "Accept-Language",
    "accept_encoding": "Accept-Encoding",
    "accept_charset": "Accept-Charset",
    "save_data": "Save-Data",
    "sec_fetch_site": "Sec-Fetch-Site",
    "sec_fetch_mode": "Sec-Fetch-Mode",
    "x_ucbrowser_ua": "X-Ucbrowser-Ua",
    "x_operamini_features": "X-Operamini-Features",
    "x_operamini_phone": "X-Operamini-Phone",
    "x_clacks_overhead": "X-Clacks-Overhead",
    "request_context": "Request-Context",
    "correlation_context": "Correlation-Context",
    "x_ms_request_root_id": "X-Ms-Request-Root-Id",
    "x_ms_request_id": "X-Ms-Request-Id",
}
ALTERNATE_VIDEO_KEY = "Video_id"

# Event names for successful and failed playbacks.
PLAY_OK = "VIDEO_OK"
PLAY_FAILURE = "VIDEO_FAILURE"

# Maximum arrival delay before a record is considered late.
MAX_ARRIVAL_DELAY_SECONDS = 300

_UNKNOWN_ADDRESS = "unknown"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON member whose value is nested, or is a number that parsing could reformat.
_LOSSY_VALUE_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?\d++[.eE])'
# Captures the text before the next unquoted number, and that number if it is a complete value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def parse_event_array(text: Column) -> Column:
    """Parse a JSON array of objects into maps; null unless the text is exactly one such array.

    ``from_json`` ignores trailing content. To detect it, the text is wrapped in an outer array with
    its own hash appended as a sentinel, and is valid only if the sentinel is the next element.
    """
    sentinel = xxhash64(text).cast("string")

    def extract_valid_events(outer_array: Column) -> Column:
        events = get(outer_array, 0)
        sentinel_matches = get(get(outer_array, 1), 0)["end"] == sentinel
        return when(sentinel_matches & forall(events, isnotnull), events)

    def parse(body: Column) -> Column:
        wrapped = concat(lit("["), body, lit(',[{"end":'), sentinel, lit("}]]"))
        parsed = from_json(
            wrapped, "array<array<map<string, string>>>", _STRICT_JSON_OPTIONS
        )
        return evaluate_once(parsed, extract_valid_events)

    return _parse_preserving_numbers(
        strip_prefix(text, BYTE_ORDER_MARK), sentinel, parse
    )


def _parse_preserving_numbers(
    text: Column, marker: Column, parse: Callable[[Column], Column]
) -> Column:
    """Parse events, preserving number formatting; ``from_json`` would turn 13.10 into 13.1.

    When that could happen, numbers are quoted and prefixed with a ``marker`` that cannot occur in
    the text. The marker is removed after parsing, along with the added quotes in nested values.
    """

    def parse_with_marker(marker: Column) -> Column:
        def restore_value(_: Column, value: Column) -> Column:
            nested_pattern = concat(lit('"'), marker, lit('([^"]*)"'))
            return replace(regexp_replace(value, nested_pattern, lit("$1")), marker)

        def restore_events(events: Column) -> Column:
            restored = transform(
                events, lambda event: transform_values(event, restore_value)
            )
            return nvl2(marker, restored, events)

        replacement = concat(lit('$1"'), marker, lit('$2"'))
        marked_text = nvl2(
            marker, regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement), text
        )
        return evaluate_once(parse(marked_text), restore_events)

    return evaluate_once(
        when(text.rlike(_LOSSY_VALUE_PATTERN), concat(marker, lit("#"))),
        parse_with_marker,
    )


def typed_device_agent(allow_list: Sequence[str] = LONG_ALLOW_LIST) -> Column:
    """Return a typed event's highest-priority non-empty user agent among allow-listed headers."""
    column_by_header = {
        key.lower(): column
        for column, key in TYPED_COLUMN_KEYS.items()
        if key in allow_list
    }
    priority_order = map(str.lower, DEVICE_HEADERS)
    return first_non_empty(
        *(column_by_header[name] for name in priority_order if name in column_by_header)
    )


def forwarded_addresses() -> Column:
    """Return the addresses in ``x_forwarded_for``, starting with the client address."""
    entries = split(regexp_replace(trim("x_forwarded_for"), " *, *", ","), ",")
    return array_remove(array_remove(entries, ""), _UNKNOWN_ADDRESS)


def client_address() -> Column:
    """Return the first address in ``x_forwarded_for``, or null if there is none."""
    first_entry = trim(substring_index("x_forwarded_for", ",", 1))
    is_address = ~first_entry.isin("", _UNKNOWN_ADDRESS)
    return when(is_address, first_entry).otherwise(get(forwarded_addresses(), 0))


def is_play() -> Column:
    """Check whether the event reports a playback outcome."""
    return col("event_name").isin(PLAY_OK, PLAY_FAILURE)


def is_failure() -> Column:
    """Check whether the event reports a failed playback; never null."""
    return col("event_name").eqNullSafe(PLAY_FAILURE)


def is_on_time(delay: int = MAX_ARRIVAL_DELAY_SECONDS) -> Column:
    """Check whether the event arrived within ``delay`` seconds; false if a timestamp is null."""
    return (col("received_at") <= add_seconds("event_time", delay)).eqNullSafe(True)
