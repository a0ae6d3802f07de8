"""Track the progress of each vehicle journey by sessionizing the live feed.

A session is a sequence of polls that list a journey with no gap longer than `MAX_SESSION_GAP`, so a
journey ID reused later starts a new session. Sessions are stored by day and merged across midnight
on read.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count_if,
    flatten,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from transitloom.execution import scratch_scope
from transitloom.functions.clock import MICROS_PER_MINUTE, micros_between, utc_date
from transitloom.operators.live.calls import flatten_estimated_calls
from transitloom.sources.store import KeyedTable, TableStore
from transitloom.streaming.runner import start_merge_stream

MAX_SESSION_GAP = 60 * MICROS_PER_MINUTE

_JOURNEY_KEYS = ["line_ref", "journey_ref"]


def _polls_to_sessions(calls: DataFrame) -> DataFrame:
    call_time = coalesce("exp_dep_time", "exp_arr_time")
    is_reached = col("is_past") & col("stop_ref").isNotNull() & call_time.isNotNull()
    return (
        calls.filter(col("journey_ref").isNotNull())
        .groupBy(utc_date("polled_at").alias("file_date"), *_JOURNEY_KEYS, "polled_at")
        .agg(
            array("polled_at").alias("polls"),
            collect_set(when(is_reached, col("stop_ref"))).alias("stops"),
            F.max(when(is_reached, struct(call_time.alias("time"), "stop_ref"))).alias(
                "last_call"
            ),
        )
        .drop("polled_at")
    )


def _merge_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sessions that overlap or are at most `MAX_SESSION_GAP` apart."""
    window = Window.partitionBy(*keys).orderBy("first_poll")
    previous_end = F.max(array_max("polls")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("first_poll", array_min("polls"))
        .withColumn(
            "after_break", micros_between(previous_end, "first_poll") > MAX_SESSION_GAP
        )
        .withColumn("session_no", count_if("after_break").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            array_distinct(flatten(collect_set("polls"))).alias("polls"),
            array_distinct(flatten(collect_set("stops"))).alias("stops"),
            F.max("last_call").alias("last_call"),
        )
        .drop("session_no")
    )


JOURNEY_SESSIONS = KeyedTable(
    "journey_sessions", partial(_merge_sessions, keys=["file_date", *_JOURNEY_KEYS])
)


def update_sessions(
    responses: DataFrame, stop_points: DataFrame, store: TableStore
) -> None:
    """Add polls to their daily sessions; a late-arriving poll can merge two sessions."""
    with scratch_scope(store.spark):
        new_sessions = _polls_to_sessions(
            flatten_estimated_calls(responses, stop_points)
        )
        store.commit(append={JOURNEY_SESSIONS: new_sessions})


def start_journey_progress(
    responses: DataFrame,
    stop_points: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `journey_progress`."""
    merge_batch = partial(update_sessions, stop_points=stop_points, store=store)
    return start_merge_stream(responses, store, JOURNEY_SESSIONS, merge_batch, every)


def journey_progress(store: TableStore) -> DataFrame:
    """Return one row per session with its first and last poll times and the last stop reached."""
    return _merge_sessions(store.read(JOURNEY_SESSIONS), _JOURNEY_KEYS).select(
        *_JOURNEY_KEYS,
        array_min("polls").alias("first_poll"),
        array_max("polls").alias("last_poll"),
        size("polls").cast("long").alias("polls"),
        size("stops").cast("long").alias("stops_reached"),
        col("last_call.stop_ref").alias("last_stop_ref"),
        col("last_call.time").alias("last_time"),
    )
