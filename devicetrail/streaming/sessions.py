"""Streaming sessionization of playback events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, xxhash64

from devicetrail.functions.events import (
    client_address,
    is_failure,
    is_on_time,
    typed_device_agent,
)
from devicetrail.functions.expressions import alias_columns
from devicetrail.functions.times import DAY, MINUTE
from devicetrail.operators.events import deduplicate_events
from devicetrail.operators.lookup import lookup_user_agent
from devicetrail.plans.scratch import materialize, materialize_with_metrics
from devicetrail.plans.sessions import merge_sessions
from devicetrail.sinks.tables import AppendTable, TimePartitionedTable, CopyOnWriteTable
from devicetrail.streaming.deduplication import read_seen_ids
from devicetrail.streaming.job import Catalog, StreamJob

SESSION_GAP = 30 * MINUTE

_VIEWER_KEYS = ["client_address", "device_agent"]
_SEEN_EVENTS_SCHEMA = "event_id bigint, received_at timestamp"
_SESSIONS_SCHEMA = (
    "client_address string, device_agent string, session_start timestamp, session_end timestamp,"
    " event_count bigint, failure_count bigint, form_factor string"
)


class ViewingSessionsJob(StreamJob):
    """Maintains ``sessions``: one row per session of a client and user agent, including open ones.

    Inactivity longer than ``SESSION_GAP`` ends a session. Late events are dropped, and redelivered
    events are deduplicated against the IDs in ``seen``. A batch merges only its own viewers'
    sessions near its event time range, and rewrites only the files that contain them.
    """

    def __init__(self, catalog: Catalog, output: str, period_seconds: int = DAY):
        super().__init__(catalog, output)
        self.seen = TimePartitionedTable(
            self.output / "seen",
            _SEEN_EVENTS_SCHEMA,
            AppendTable,
            "received_at",
            period_seconds,
        )
        self.sessions = CopyOnWriteTable(
            self.output / "sessions", _SESSIONS_SCHEMA, "session_end", period_seconds
        )

    def narrow(self, source: DataFrame) -> DataFrame:
        """Convert each on-time event to a single-event session, dropping rows with nulls."""
        session_columns = alias_columns(
            client_address=client_address(),
            device_agent=typed_device_agent(),
            session_start=col("event_time"),
            session_end=col("event_time"),
            event_count=lit(1),
            failure_count=is_failure().cast("int"),
        )
        return (
            source.filter(is_on_time())
            .select("event_id", "received_at", *session_columns)
            .dropna()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = read_seen_ids(batch_df, batch_id, self.seen)
        new_events, bounds = materialize_with_metrics(
            deduplicate_events(batch_df).join(seen_ids, "event_id", "left_anti"),
            start=F.min(unix_seconds("session_start")),
            end=F.max(unix_seconds("session_end")) + 1,
        )
        if bounds["start"] is None:
            return
        self.seen.write(batch_id, new_events)

        earliest_end = bounds["start"] - SESSION_GAP
        period_seconds = self.sessions.period_seconds
        periods = [
            period
            for period in self.sessions.periods()
            if period + period_seconds > earliest_end
        ]
        is_within_gap = (col("session_end") >= timestamp_seconds(lit(earliest_end))) & (
            col("session_start") <= timestamp_seconds(lit(bounds["end"] + SESSION_GAP))
        )
        viewer_hash = xxhash64(*_VIEWER_KEYS).alias("viewer")
        candidates = (
            self.sessions.read_with_files(periods)
            .filter(is_within_gap)
            .select("*", viewer_hash)
        )
        affected_sessions = materialize(
            candidates.join(
                new_events.select(viewer_hash).distinct(), "viewer", "left_semi"
            )
        )

        intervals = new_events.unionByName(affected_sessions, allowMissingColumns=True)
        aggregations = {"event_count": F.sum, "failure_count": F.sum}
        merged = merge_sessions(intervals, _VIEWER_KEYS, SESSION_GAP, aggregations)
        sessions = lookup_user_agent(
            merged,
            self.catalog,
            "device_agent",
            ["form_factor"],
            before_shuffle=materialize,
        )
        self.sessions.revise(
            batch_id, affected_sessions, [*_VIEWER_KEYS, "session_start"], sessions
        )
