"""Parse raw log lines into columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, size, split, when

from devicetrail.functions import logs
from devicetrail.functions.text import digits_to_int, digits_to_long
from devicetrail.operators.headers import with_header_values
from devicetrail.plans.layout import repartition_small_input, with_column_evaluated_once

# Indices of the quoted fields after splitting a combined-format line on its six quotes.
_QUOTED_FIELDS = {"request": 1, "referrer": 3, "useragent": 5}
_UNQUOTED_INDICES = (0, 2, 4, 6)


def parse_access_log(
    df: DataFrame, column: str = "raw_line", keep_malformed: bool = False
) -> DataFrame:
    """Parse combined-format lines into string columns, preserving the values verbatim.

    Malformed lines are dropped, or kept with a null ``host`` if ``keep_malformed`` is set.

    Quoted text makes up three quarters of a line and is slow to match with the regex. It is
    stripped before matching if the line has only the six quotes that the format requires.
    """
    line = col(column)
    parts = col("_pieces")
    groups = col("_groups")
    use_fast_path = (size(parts) == 7) & ~line.contains("\n")
    stripped_line = concat_ws('""', *(get(parts, index) for index in _UNQUOTED_INDICES))
    matched = with_column_evaluated_once(
        repartition_small_input(df).withColumn("_pieces", split(line, '"')),
        "_groups",
        logs.parse_access_fields(when(use_fast_path, stripped_line).otherwise(line)),
    )

    fields = {name: get(groups, index) for index, name in enumerate(logs.ACCESS_FIELDS)}
    for name, index in _QUOTED_FIELDS.items():
        fields[name] = when(use_fast_path, get(parts, index)).otherwise(fields[name])
    is_well_formed = fields["host"] != ""
    if keep_malformed:
        fields = {name: when(is_well_formed, field) for name, field in fields.items()}
    else:
        matched = matched.filter(is_well_formed)
    return matched.withColumns(fields).drop("_pieces", "_groups")


def parse_access_requests(df: DataFrame, column: str = "raw_line") -> DataFrame:
    """Apply ``parse_access_log`` and add typed columns, which are null for unparseable values."""
    return parse_access_log(df, column).withColumns(
        {
            "request_time": logs.parse_request_time(col("log_time")),
            "request_path": logs.request_path("request"),
            "status_code": digits_to_int("status"),
            "response_bytes": digits_to_long("response_size"),
        }
    )


def drop_completion_lines(df: DataFrame, column: str = "raw_line") -> DataFrame:
    """Drop the forensic log lines that only mark a request as served."""
    return df.filter(~logs.is_completion_line(col(column)))


def parse_forensic_log(
    df: DataFrame, column: str = "raw_line", keep_malformed: bool = False
) -> DataFrame:
    """Add ``forensic_id``, ``request``, ``headers``, ``host`` and ``useragent`` to request lines.

    A trailing carriage return is stripped from each line. Completion lines are always dropped.
    Malformed lines are dropped, or kept with a null ``request`` if ``keep_malformed`` is set.
    """
    line, parts = col(column), col("_pieces")
    filtered = drop_completion_lines(df, column)
    if not keep_malformed:
        filtered = filtered.filter(logs.is_request_line(line))
    fields = {
        "forensic_id": get(parts, 0),
        "request": get(parts, 1),
        "headers": logs.parse_forensic_headers(parts),
    }
    parsed = (
        repartition_small_input(filtered)
        .withColumn(column, logs.strip_carriage_return(line))
        .withColumn("_pieces", split(line, r"\|"))
        .withColumns(fields)
        .drop("_pieces")
    )
    with_values = with_header_values(
        parsed, {"host": "Host", "useragent": "User-Agent"}
    )
    return with_values.withColumn("host", coalesce("host", lit("-")))
