"""Queries on delays, headways and delivered service."""

from pyspark.sql import DataFrame, SparkSession

from transitloom.execution import new_scratch_path
from transitloom.jobs import analyses
from transitloom.operators.live.disruptions import flatten_disruptions
from transitloom.operators.punctuality import (
    as_run,
    calls,
    connections,
    delays,
    matching,
)
from transitloom.sources.tables import read_feed, read_table


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.calls_by_service_date(read_table(spark, data_dir, "daily_calls"))


def calls_by_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observed call, with its service date and delay."""
    daily_calls = read_table(spark, data_dir, "daily_calls")
    return analyses.export_service_date_calls(
        daily_calls, new_scratch_path(spark, "calls")
    )


def line_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate punctuality, cancellations and long-train usage by line and day."""
    return delays.line_punctuality(_read_calls(spark, data_dir))


def observed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed headways and the resulting wait time for each platform."""
    return delays.observed_headways(_read_calls(spark, data_dir))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay gained or recovered between stops on each line."""
    return delays.segment_delay_gain(_read_calls(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate missed planned connections and time lost by interchange and line pair."""
    stop_points = read_table(spark, data_dir, "stop_points")
    planned_connections = connections.planned_connections(
        _read_calls(spark, data_dir), stop_points
    )
    return connections.missed_connections(planned_connections)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles by line and hour of day, with subtotals and a grand total."""
    return delays.approx_delay_quantiles(_read_calls(spark, data_dir))


def disruption_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays and cancellations during each disruption, with the line's baseline delay."""
    disruptions = flatten_disruptions(read_table(spark, data_dir, "live_responses"))
    return delays.disruption_delay_impact(disruptions, _read_calls(spark, data_dir))


def planned_vs_observed_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled trips with observed journeys by line and day."""
    return matching.planned_vs_observed(
        _read_calls(spark, data_dir), read_feed(spark, data_dir)
    )


def match_journeys_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each observed journey to its scheduled trip."""
    return matching.match_journeys_to_trips(
        _read_calls(spark, data_dir), read_feed(spark, data_dir)
    )


def as_run_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled call with its observed time and delay, including unobserved calls."""
    return as_run.as_run_timetable(
        _read_calls(spark, data_dir), read_feed(spark, data_dir)
    )


def learn_next_stop_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-stop delays for the last day, training on the preceding days."""
    daily_calls = read_table(spark, data_dir, "daily_calls")
    return analyses.export_delay_forecast(
        daily_calls, new_scratch_path(spark, "forecast")
    )
