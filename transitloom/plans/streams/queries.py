"""Queries that replay a table through a streaming job and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from transitloom.execution import new_scratch_path
from transitloom.jobs.collectors import (
    CALLS,
    MONITORED_CALLS,
    open_daily_store,
    stored_disruptions,
)
from transitloom.operators.live.calls import CALL_COLUMNS
from transitloom.operators.rows import union_all
from transitloom.sources.responses import (
    ESTIMATED_TIMETABLE,
    LINE_REPORTS,
    STOP_MONITORING,
    filter_by_endpoint,
)
from transitloom.sources.store import TableStore
from transitloom.sources.tables import read_table, read_tables
from transitloom.streaming import (
    collectors,
    delays,
    disrupted_journeys,
    progress,
    timetables,
)
from transitloom.streaming.runner import replay_as_stream


def _live(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> tuple[DataFrame, DataFrame, TableStore]:
    """Return the union of the per-endpoint streams, the stop register and an empty store."""
    responses, stop_points = read_tables(
        spark, data_dir, "live_responses", "stop_points"
    )
    streams = [
        replay_as_stream(
            filter_by_endpoint(responses, endpoint),
            "response_id",
            new_scratch_path(spark, endpoint),
        )
        for endpoint in endpoints
    ]
    return (
        union_all(streams),
        stop_points,
        open_daily_store(spark, new_scratch_path(spark, "live")),
    )


def stream_latest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation per past call, upserted to daily files as responses arrive."""
    responses, stop_points, store = _live(spark, data_dir, ESTIMATED_TIMETABLE)
    collectors.start_latest_calls(responses, stop_points, store).awaitTermination()
    return store.read(CALLS).select(*CALL_COLUMNS, "polled_at")


def stream_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily disruption records, each with its first-seen time for that day."""
    responses, _, store = _live(spark, data_dir, LINE_REPORTS)
    collectors.start_disruptions_stream(responses, store).awaitTermination()
    return stored_disruptions(store)


def stream_monitored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past calls at monitored stops, appended exactly once despite redeliveries."""
    responses, stop_points, store = _live(spark, data_dir, STOP_MONITORING)
    collectors.start_monitored_calls(responses, stop_points, store).awaitTermination()
    return store.read(MONITORED_CALLS).drop("file_date")


def stream_line_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay per line over sliding one-hour windows; revised times replace older ones."""
    responses, stop_points, store = _live(spark, data_dir, ESTIMATED_TIMETABLE)
    delays.start_delay_windows(responses, stop_points, store).awaitTermination()
    return delays.delay_windows(store)


def stream_journey_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each journey was reported and its last stop reached, disambiguating reused IDs."""
    responses, stop_points, store = _live(spark, data_dir, ESTIMATED_TIMETABLE)
    progress.start_journey_progress(responses, stop_points, store).awaitTermination()
    return progress.journey_progress(store)


def stream_disrupted_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journeys that ran during a reported disruption on their line."""
    responses, stop_points, store = _live(
        spark, data_dir, ESTIMATED_TIMETABLE, LINE_REPORTS
    )
    disrupted_journeys.start_disrupted_journeys(
        responses, stop_points, store
    ).awaitTermination()
    return disrupted_journeys.disrupted_journeys(store)


def stream_timetable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's daily timetable, updated as archives arrive in any order."""
    catalog = read_table(spark, data_dir, "feed_archives")
    stream = replay_as_stream(
        catalog, "resource_id", new_scratch_path(spark, "landing")
    )
    store = timetables.open_timetable_store(
        spark, new_scratch_path(spark, "timetables")
    )
    timetables.start_timetable_days_stream(stream, store).awaitTermination()
    return timetables.timetable_days(store)
