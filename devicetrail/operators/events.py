"""Parse JSON text into one row per event, with schemaless or typed fields."""

import io
import json
import re
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial
from itertools import count
from typing import Literal, TextIO, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    get,
    left,
    lit,
    map_entries,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from devicetrail.functions.events import (
    ALTERNATE_VIDEO_KEY,
    TYPED_COLUMN_KEYS,
    parse_event_array,
)
from devicetrail.functions.headers import HEADER_LIST_TYPE
from devicetrail.functions.text import BYTE_ORDER_MARK
from devicetrail.operators.headers import with_header_values
from devicetrail.plans.aggregates import top_k_per_group
from devicetrail.plans.layout import (
    MEBIBYTE,
    repartition_small_input,
    with_column_evaluated_once,
)

OnMalformed = Literal["skip", "keep", "fail"]

_JSON_WHITESPACE = re.compile(r"[ \t\r\n]*")
# Length of an escaped surrogate pair.
_MAX_TOKEN_CHARS = 12
_ERROR_PREVIEW_CHARS = 200


def explode_messages(
    df: DataFrame, column: str = "message_text", on_malformed: OnMalformed = "skip"
) -> DataFrame:
    """Explode a column of JSON arrays into one row per event, with ``event_no`` and ``headers``.

    Text that is not a single array of objects is malformed. Depending on ``on_malformed``, it is
    skipped, fails the job, or is kept as one row with a null ``event_no`` and the raw text in
    ``unreadable_text``.
    """
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(f"on_malformed must be one of {get_args(OnMalformed)}")
    text, events = col(column), col("_events")
    parsed = repartition_small_input(df).withColumn("_events", parse_event_array(text))
    if on_malformed == "keep":
        parsed = parsed.withColumn("unreadable_text", when(events.isNull(), text))
        fallback = array(lit(None))
    elif on_malformed == "fail":
        preview = left(text, lit(_ERROR_PREVIEW_CHARS))
        fallback = raise_error(
            concat_ws(": ", lit("not a JSON array of objects"), preview)
        )
    else:
        fallback = array()
    return _explode_events(parsed, coalesce(events, fallback)).drop(column, "_events")


def explode_objects(df: DataFrame, column: str = "file_text") -> DataFrame:
    """Explode a column of concatenated JSON objects into one row per event.

    Parsing stops at the first value that is not a complete object. The remaining text is kept in
    additional rows, as in ``explode_messages(on_malformed="keep")``.
    """
    return explode_buffered_objects(
        repartition_small_input(df), column, lambda text: io.StringIO(text or "")
    )


def explode_buffered_objects(
    df: DataFrame,
    column: str,
    open_text: Callable[[str], TextIO],
    buffer_chars: int = MEBIBYTE,
) -> DataFrame:
    """Like ``explode_objects``, but read the stream ``open_text`` returns for each column value.

    Reads are buffered. The buffer grows only when a single object does not fit in it.
    """
    record_schema = StructType.fromDDL(
        "event_no int, _object string, unreadable_text string"
    )
    split_batches = partial(
        _split_json_batches,
        column=column,
        open_text=open_text,
        buffer_chars=buffer_chars,
    )
    objects = df.mapInArrow(
        split_batches, StructType([*df.drop(column).schema, *record_schema])
    )
    event = get(parse_event_array(concat(lit("["), "_object", lit("]"))), 0)
    headers = map_entries(event).cast(HEADER_LIST_TYPE)
    return with_column_evaluated_once(objects, "headers", headers).drop("_object")


def is_event() -> Column:
    """Return whether an exploded row is an event rather than retained malformed text."""
    return col("event_no").isNotNull()


def project_events(events: DataFrame, **extra_keys: str) -> DataFrame:
    """Replace ``headers`` with the typed columns and any extra ones given as ``column="Key"``."""
    keys = {**TYPED_COLUMN_KEYS, **extra_keys, "_other_video_id": ALTERNATE_VIDEO_KEY}
    return (
        with_header_values(events, keys)
        .withColumn("video_id", coalesce("video_id", "_other_video_id"))
        .drop("headers", "_other_video_id")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one row per ``event_id``, assuming rows with the same ID are identical.

    This takes half the time of ``dropDuplicates`` and likewise deduplicates within each task
    before the shuffle.
    """
    return top_k_per_group(events, ["event_id"], ["event_id"], 1, "_copy_no").drop(
        "_copy_no"
    )


def with_ingest_time(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add ``ingest_time``, set to ``clock`` if given or to the current timestamp otherwise."""
    if clock is not None and clock.tzinfo is None:
        raise ValueError("the clock needs a time zone")
    return df.withColumn("ingest_time", lit(clock) if clock else current_timestamp())


def _explode_events(df: DataFrame, events: Column) -> DataFrame:
    event_columns = {
        "event_no": when(col("_event").isNotNull(), col("_place") + 1),
        "headers": map_entries("_event").cast(HEADER_LIST_TYPE),
    }
    exploded = df.select("*", posexplode(events).alias("_place", "_event"))
    return exploded.withColumns(event_columns).drop("_place", "_event")


def _split_json_batches(
    batches: Iterator[pa.RecordBatch],
    column: str,
    open_text: Callable[[str], TextIO],
    buffer_chars: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one numbered row per JSON object and one row per unparsed text chunk."""

    def iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_index, value in enumerate(batch[column]):
            with open_text(value.as_py()) as source:
                yield from (
                    (row_index, *record)
                    for record in _iter_json_objects(source, buffer_chars)
                )

    for batch in batches:
        for records in _batch_by_size(iter_records(batch), buffer_chars):
            row_indices, event_numbers, objects, unparsed_chunks = zip(
                *records, strict=True
            )
            yield (
                batch.drop_columns(column)
                .take(pa.array(row_indices))
                .append_column("event_no", pa.array(event_numbers, pa.int32()))
                .append_column("_object", pa.array(objects, pa.string()))
                .append_column(
                    "unreadable_text", pa.array(unparsed_chunks, pa.string())
                )
            )


def _batch_by_size(
    records: Iterator[tuple], target_chars: int
) -> Iterator[list[tuple]]:
    batch, batch_chars = [], 0
    for record in records:
        batch.append(record)
        batch_chars += len(record[-2] or record[-1])
        if batch_chars >= target_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _iter_json_objects(
    source: TextIO, buffer_chars: int
) -> Iterator[tuple[int | None, str | None, str | None]]:
    """Yield a stream's leading JSON objects with their numbers, then any remaining text in chunks.

    Spark's JSON functions cannot tell where a value ends, so this only finds object boundaries.
    """
    decoder = json.JSONDecoder(
        parse_int=str, parse_constant=_reject_json_constant, object_pairs_hook=len
    )
    text = source.read(buffer_chars).removeprefix(BYTE_ORDER_MARK)
    start = 0
    event_numbers = count(1)
    while True:
        start = _JSON_WHITESPACE.match(text, start).end()
        if text[start : start + 1] not in ("{", ""):
            break
        try:
            _, end = decoder.raw_decode(text, start)
        except (ValueError, RecursionError) as error:
            read_size = max(buffer_chars, len(text) - start)
            if not (_may_be_truncated(error) and (chunk := source.read(read_size))):
                break
            text, start = text[start:] + chunk, 0
        else:
            yield next(event_numbers), text[start:end], None
            start = end
    unparsed_chunk = text[start:]
    while unparsed_chunk:
        yield None, None, unparsed_chunk
        unparsed_chunk = source.read(buffer_chars)


def _may_be_truncated(error: Exception) -> bool:
    """Return whether the error suggests truncation: an unterminated string or a bad last token."""
    return isinstance(error, json.JSONDecodeError) and (
        error.msg.startswith("Unterminated string")
        or len(error.doc) - error.pos <= _MAX_TOKEN_CHARS
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
