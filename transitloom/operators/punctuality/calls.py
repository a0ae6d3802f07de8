"""Deduplicate calls by service date and derive the legs between consecutive calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, struct, when

from transitloom.functions.clock import local_date, whole_seconds_between
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.live.calls import CALL_COLUMNS

CANCELLED_STATUS = "cancelled"

RUN_KEYS = ["service_date", "line_ref", "journey_ref"]
SEGMENT_KEYS = ["line_ref", "from_stop_ref", "to_stop_ref"]


def calls_by_service_date(
    daily_calls: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Deduplicate calls across daily files, keeping the latest file's row, and compute delays.

    Calls before the network's `day_start_hour` belong to the previous service date.
    """
    call_time = coalesce("exp_dep_time", "exp_arr_time")
    service_date = local_date(call_time, network.time_zone, network.day_start_hour)
    keys = [*RUN_KEYS, "stop_ref"]
    value_cols = [name for name in CALL_COLUMNS if name not in [*keys, "file_date"]]
    delay_s = coalesce(
        whole_seconds_between("aim_dep_time", "exp_dep_time"),
        whole_seconds_between("aim_arr_time", "exp_arr_time"),
    )
    departure_cancelled, arrival_cancelled = (
        col(status).eqNullSafe(CANCELLED_STATUS)
        for status in ("dep_status", "arr_status")
    )
    return (
        daily_calls.filter(call_time.isNotNull())
        .withColumns({"service_date": service_date, "call_time": call_time})
        .groupBy(*keys)
        .agg(F.max(struct("file_date", "call_time", *value_cols)).alias("newest"))
        .select(*keys, "newest.*")
        .select(
            *keys,
            "call_time",
            coalesce("aim_dep_time", "aim_arr_time").alias("aim_time"),
            delay_s.alias("delay_s"),
            (departure_cancelled | arrival_cancelled).alias("cancelled"),
            "longtrain",
        )
    )


def measured_delay() -> Column:
    """Return a call's delay, or null if it was cancelled."""
    return when(~col("cancelled"), col("delay_s"))


def measured_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that were not cancelled and have a non-null delay."""
    return calls.filter(measured_delay().isNotNull())


def journey_legs(calls: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive measured calls in a journey, with both delays."""
    journey_window = Window.partitionBy(*RUN_KEYS).orderBy(
        "aim_time", "call_time", "stop_ref"
    )
    legs = measured_calls(calls).select(
        *RUN_KEYS,
        col("stop_ref").alias("from_stop_ref"),
        lead("stop_ref").over(journey_window).alias("to_stop_ref"),
        col("delay_s").alias("current_delay_s"),
        lead("delay_s").over(journey_window).alias("actual_delay_s"),
        "aim_time",
        "longtrain",
    )
    gain_s = col("actual_delay_s") - col("current_delay_s")
    return legs.filter(col("to_stop_ref").isNotNull()).withColumn("gain_s", gain_s)
