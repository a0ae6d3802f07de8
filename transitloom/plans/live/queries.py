"""Queries on real-time API responses."""

from pyspark.sql import DataFrame, SparkSession

from transitloom.execution import new_scratch_path
from transitloom.jobs import analyses, collectors
from transitloom.operators.live import calls, disruptions, health, register
from transitloom.sources.tables import read_table, read_tables


def flatten_estimated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per reported call on a tracked line, including predictions."""
    responses, stop_points = read_tables(
        spark, data_dir, "live_responses", "stop_points"
    )
    return calls.flatten_estimated_calls(responses, stop_points)


def flatten_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per disruption observation, with its current period, texts and sections."""
    return disruptions.flatten_disruptions(
        read_table(spark, data_dir, "live_responses")
    )


def collect_estimated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the polled past calls into a copy of the daily files, and return the changed days."""
    responses, stop_points = read_tables(
        spark, data_dir, "live_responses", "stop_points"
    )
    store = collectors.open_daily_store(spark, new_scratch_path(spark, "calls"))
    collectors.import_daily_calls(read_table(spark, data_dir, "daily_calls"), store)
    return collectors.collect_estimated_calls(responses, stop_points, store.folder)


def collect_monitored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed calls for each line and monitored stop."""
    responses, stop_points = read_tables(
        spark, data_dir, "live_responses", "stop_points"
    )
    report_dir = new_scratch_path(spark, "report")
    return collectors.collect_monitored_calls(responses, stop_points, report_dir).drop(
        "polled_at"
    )


def collect_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily disruption files and return each disruption's latest state per local day."""
    responses = read_table(spark, data_dir, "live_responses")
    stored = collectors.collect_disruptions(
        responses, new_scratch_path(spark, "disruptions")
    )
    return stored.drop("first_seen")


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each disruption's first and last observation, affected lines and peak severity."""
    return disruptions.disruption_episodes(flatten_disruptions(spark, data_dir))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, unparseable, duplicate and late responses per endpoint and hour."""
    return health.poll_health(read_table(spark, data_dir, "live_responses"))


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of published predictions per line and prediction horizon."""
    return health.prediction_error_by_horizon(flatten_estimated_calls(spark, data_dir))


def unknown_call_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops reported by vehicles but missing from the stop register."""
    return register.unknown_call_stops(
        *read_tables(spark, data_dir, "daily_calls", "stop_points")
    )


def zone_stop_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per day and zone name, most frequent first."""
    daily_calls, stop_points = read_tables(
        spark, data_dir, "daily_calls", "stop_points"
    )
    return analyses.count_zone_calls(
        daily_calls, stop_points, new_scratch_path(spark, "report")
    )
