"""Measure how often planned transfers between lines are missed and how much time riders lose.

Each transfer uses two as-of joins: one against the schedule to find the intended departure, and one
against the observations to find the first departure a rider could catch. This avoids joining each
call to every call on another line, and keeps a busy interchange from being handled by one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from transitloom.execution import materialize
from transitloom.functions.numbers import floor_div
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.ordered import with_next_event

MIN_TRANSFER_S = 120
MAX_WAIT_S = 1800

_MICROS_PER_SECOND = 1_000_000
_INTERCHANGE_KEYS = ["service_date", "zdaid"]
_PLATFORM_KEYS = [*_INTERCHANGE_KEYS, "to_line", "stop_ref"]


def _calls_in_zones(
    calls: DataFrame, stop_points: DataFrame, network: Network
) -> DataFrame:
    zones = stop_points.select(
        network.stop_ref("arrid").alias("stop_ref"), "zdaid"
    ).dropna()
    return calls.join(zones, "stop_ref").select(
        *_INTERCHANGE_KEYS,
        col("line_ref").alias("to_line"),
        "stop_ref",
        "journey_ref",
        unix_micros("aim_time").alias("aimed"),
        when(~col("cancelled"), unix_micros("call_time")).alias("made"),
    )


def planned_connections(
    calls: DataFrame,
    stop_points: DataFrame,
    min_transfer_s: int = MIN_TRANSFER_S,
    max_wait_s: int = MAX_WAIT_S,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Return one row per call and connecting platform of another line in the same zone.

    `calls` must be keyed by service date. The connection is the platform's first departure
    scheduled `min_transfer_s` to `max_wait_s` (inclusive) after the call. It is `missed` unless
    both ran and left at least `min_transfer_s` to transfer. `lost_s` is the time from its scheduled
    departure to the first departure a rider could catch there, or null if there was none that day.
    """
    transfer_us = min_transfer_s * _MICROS_PER_SECOND
    wait_us = max_wait_s * _MICROS_PER_SECOND
    zone_calls = materialize(_calls_in_zones(calls, stop_points, network))
    aimed, actual = col("aimed"), col("made")
    planned = zone_calls.filter(aimed.isNotNull())

    def to_bucket(time_us: Column) -> Column:
        return floor_div(time_us, max(wait_us, 1))

    # Join on time buckets so a call only matches platforms with a departure in range of its bucket.
    feeder_buckets = explode(
        array(to_bucket(aimed - wait_us), to_bucket(aimed - transfer_us))
    )
    platforms = materialize(
        planned.select(*_PLATFORM_KEYS, feeder_buckets.alias("slot")).distinct()
    )
    feeders = planned.select(
        *_INTERCHANGE_KEYS,
        to_bucket(aimed).alias("slot"),
        col("to_line").alias("from_line"),
        (aimed + transfer_us).alias("ready_by_plan"),
        (actual + transfer_us).alias("ready"),
    )
    transfers = feeders.join(platforms, [*_INTERCHANGE_KEYS, "slot"]).filter(
        "from_line != to_line"
    )

    departures = planned.select(
        *_PLATFORM_KEYS, struct(aimed, "journey_ref", actual).alias("wanted")
    )
    candidates = with_next_event(
        transfers, departures, _PLATFORM_KEYS, "ready_by_plan", "wanted"
    )
    connections = candidates.filter(
        col("wanted.aimed") - col("ready_by_plan") <= wait_us - transfer_us
    )
    observed = zone_calls.filter(actual.isNotNull()).select(
        *_PLATFORM_KEYS, struct(actual).alias("caught")
    )
    return with_next_event(
        connections, observed, _PLATFORM_KEYS, "ready", "caught"
    ).select(
        *_PLATFORM_KEYS,
        "from_line",
        coalesce(col("wanted.made") < col("ready"), lit(True)).alias("missed"),
        ((col("caught.made") - col("wanted.aimed")) / _MICROS_PER_SECOND).alias(
            "lost_s"
        ),
    )


def missed_connections(connections: DataFrame) -> DataFrame:
    """Count planned, missed and stranded (no later departure) connections by day, zone and line pair."""
    return connections.groupBy(*_INTERCHANGE_KEYS, "from_line", "to_line").agg(
        count("*").alias("planned"),
        count_if("missed").alias("missed"),
        count_if(isnull("lost_s")).alias("stranded"),
        avg("lost_s").alias("mean_lost_s"),
    )
