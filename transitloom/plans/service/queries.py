"""Queries on scheduled service and transit networks."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from transitloom.operators.timetable import (
    calendars,
    networks,
    profiles,
    routing,
    service,
)
from transitloom.sources.tables import read_feed

TRAVEL_DAY = datetime.date(2025, 3, 31)
TRAVEL_START_S = 8 * 3600


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active services per day, based on each snapshot's calendars and exceptions."""
    return calendars.service_days(read_feed(spark, data_dir)).drop("snapshot_no")


def governing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective snapshot per day; each supersedes earlier ones from its start date."""
    return calendars.governing_snapshots(read_feed(spark, data_dir))


def running_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per service date and active trip, using the publisher's original IDs."""
    feed = read_feed(spark, data_dir)
    return calendars.running_trips(feed, calendars.effective_windows(feed)).select(
        "slug",
        "service_date",
        "trip_id",
        "snapshot_at",
        "route_id",
        "service_id",
        "direction_id",
    )


def route_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, service span and vehicle time by route and day."""
    return service.aggregate_route_daily_service(read_feed(spark, data_dir))


def stop_scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled headways by stop and day of week over the full history."""
    return service.stop_scheduled_headways(read_feed(spark, data_dir))


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no active trips, which indicate expired feeds."""
    return service.find_service_gaps(read_feed(spark, data_dir))


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled run times, distances and speeds between consecutive stops on each route."""
    return service.compute_segment_speeds(read_feed(spark, data_dir))


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in each dataset's current network to detect isolated routes."""
    return networks.find_connected_components(
        networks.build_network_edges(read_feed(spark, data_dir))
    )


def approx_network_betweenness(
    spark: SparkSession,
    data_dir: str,
    error: float = networks.BETWEENNESS_MAX_ERROR,
    confidence: float = networks.BETWEENNESS_CONFIDENCE,
) -> DataFrame:
    """Estimate edge betweenness centrality for each dataset's current network.

    Each estimate is within `error` of the true value at the given `confidence`. An error of 0
    gives exact results.
    """
    edges = networks.build_network_edges(read_feed(spark, data_dir))
    return networks.estimate_edge_betweenness(edges, error, confidence)


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    day: datetime.date = TRAVEL_DAY,
    start_s: int = TRAVEL_START_S,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Compute earliest arrivals per stop, by default from the busiest stop on a Monday at 8:00."""
    return routing.compute_earliest_arrivals(
        read_feed(spark, data_dir), day, start_s, origins
    )


def approx_distinct_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stop and stop pattern counts to size the history before merging."""
    return profiles.approx_distinct_patterns(read_feed(spark, data_dir).stop_times)


def learn_stop_service_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stops by their hourly distribution of departures."""
    return profiles.cluster_service_profiles(
        profiles.compute_hourly_departure_shares(read_feed(spark, data_dir))
    )
