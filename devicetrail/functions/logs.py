"""Column expressions for web server logs in the combined and forensic formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    instr,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    try_to_timestamp,
    when,
)

from devicetrail.functions.headers import make_header
from devicetrail.functions.text import non_empty, strip_suffix

# Regex for the combined log format, and the fields it captures. The ident field is skipped.
COMBINED_FORMAT = r'(\S+)\s+\S+\s+(\S+)\s+\[(.+)\]\s+"(.*?)"\s+([0-9]+)\s+(\S+)\s+"(.*?)"\s+"(.*?)"\s*'
ACCESS_FIELDS = (
    "host",
    "remote_user",
    "log_time",
    "request",
    "status",
    "response_size",
    "referrer",
    "useragent",
)

# Timestamp format of combined logs, e.g. 07/Mar/2025:09:05:00 -0500.
_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_LOG_TIME_PATTERN = r"\A\d\d/[A-Z][a-z]{2}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"

# With (?d) (UNIX_LINES), a dot matches any character except a line feed.
_FULL_LINE_PATTERN = rf"(?d)\A{COMBINED_FORMAT}\z"


def parse_access_fields(line: Column) -> Column:
    """Parse a line into an array of ``ACCESS_FIELDS``. The first is empty for a malformed line.

    A single replacement joins all capture groups with line feeds, which no field can contain. This
    evaluates the regex once per line, whereas ``regexp_extract`` would evaluate it once per field.
    """
    replacement = "\n".join(f"${index}" for index in range(1, len(ACCESS_FIELDS) + 1))
    return split(
        regexp_replace(line, rf"{_FULL_LINE_PATTERN}|\A(?s:.*)", replacement), "\n"
    )


def parse_request_time(log_time: Column) -> Column:
    """Parse the log time as a timestamp; null if it is invalid or in an unexpected format."""
    parsed = try_to_timestamp(log_time, lit(_LOG_TIME_FORMAT))
    return when(log_time.rlike(_LOG_TIME_PATTERN), parsed)


def request_target(request: Column | str) -> Column:
    """Extract the target from a request line such as ``GET /a?b=1 HTTP/1.1``; null if missing."""
    return get(split(request, " ", 3), 1)


def request_path(request: Column | str) -> Column:
    """Extract the request target without its query string."""
    return substring_index(request_target(request), "?", 1)


def referrer_target(referrer: Column | str) -> Column:
    """Extract the path and query string of a referrer URL; null if it has no scheme or no path."""
    return non_empty(regexp_extract(referrer, r"(?s)://[^/]*(/.*)", 1))


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return that CRLF files leave on a forensic log line."""
    return strip_suffix(line, "\r")


def is_completion_line(line: Column) -> Column:
    """Check whether a forensic log line is the ``-id`` marker of a completed request."""
    return line.startswith("-")


def is_request_line(line: Column) -> Column:
    """Check whether a forensic log line has the form ``+id|request|Name:value|...``."""
    return ~is_completion_line(line) & line.contains("|")


def parse_forensic_headers(fields: Column) -> Column:
    """Parse the header list from a request line split on ``|``, preserving colons in values."""

    def parse_header(field: Column) -> Column:
        return make_header(
            substring_index(field, ":", 1), substr(field, instr(field, ":") + 1)
        )

    header_fields = F.filter(
        fields, lambda field, index: (index >= 2) & field.contains(":")
    )
    return transform(header_fields, parse_header)
