"""Per-line delay metrics over one-hour sliding windows of the live feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from transitloom.execution import scratch_scope
from transitloom.functions.clock import utc_date, whole_seconds_between
from transitloom.operators.live.calls import (
    POLL_COLUMNS,
    flatten_estimated_calls,
    recency_order,
)
from transitloom.operators.punctuality.delays import LATE_S
from transitloom.operators.rows import keep_max_by_key
from transitloom.sources.store import KeyedTable, TableStore
from transitloom.streaming.runner import start_merge_stream

_DEPARTURE_KEYS = ["line_ref", "journey_ref", "stop_ref", "aim_dep_time"]

DEPARTURE_DELAYS = KeyedTable(
    "departure_delays",
    lambda df: keep_max_by_key(df, ["file_date", *_DEPARTURE_KEYS], recency_order()),
)


def update_delays(
    responses: DataFrame, stop_points: DataFrame, store: TableStore
) -> None:
    """Upsert the latest delay of each departure, partitioned by its scheduled UTC date."""
    with scratch_scope(store.spark):
        delays = (
            flatten_estimated_calls(responses, stop_points)
            .filter("is_past")
            .select(
                utc_date("aim_dep_time").alias("file_date"),
                *_DEPARTURE_KEYS,
                whole_seconds_between("aim_dep_time", "exp_dep_time").alias("delay_s"),
                *POLL_COLUMNS,
            )
        )
        store.commit(append={DEPARTURE_DELAYS: delays.dropna()})


def start_delay_windows(
    responses: DataFrame,
    stop_points: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `delay_windows`; a revised time replaces the previous one."""
    merge_batch = partial(update_delays, stop_points=stop_points, store=store)
    return start_merge_stream(responses, store, DEPARTURE_DELAYS, merge_batch, every)


def delay_windows(store: TableStore, dates: set[str] | None = None) -> DataFrame:
    """Aggregate calls and delays per line over one-hour windows that slide every 30 minutes.

    Windows are based on scheduled departure time. If `dates` is given, only departures scheduled
    for those UTC dates are read.
    """
    return (
        store.read(DEPARTURE_DELAYS, dates)
        .withColumn("window", window("aim_dep_time", "1 hour", "30 minutes"))
        .groupBy("line_ref", col("window.start").alias("window_start"))
        .agg(
            count("*").alias("calls"),
            count_if(col("delay_s") >= LATE_S).alias("late_calls"),
            avg("delay_s").alias("mean_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )
