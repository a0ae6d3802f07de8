"""Clean the stored calls and order them within each journey."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lower,
    row_number,
    struct,
    when,
)

from transitloom.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    local_date,
    local_time_of_day,
    micros_between,
    add_micros,
    whole_seconds_between,
)
from transitloom.functions.numbers import floor_div
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.rows import (
    set_fingerprint,
    collect_sorted_structs,
    collect_sorted_set,
)

LINE_DAY_KEYS = ["file_date", "line_ref"]
JOURNEY_KEYS = [*LINE_DAY_KEYS, "journey_ref"]

LONG_JOURNEY_S = 1500


def journey_window() -> WindowSpec:
    """Return a window partitioned by journey and ordered by call number."""
    return Window.partitionBy(*JOURNEY_KEYS).orderBy("call_no")


def observed_calls(
    daily_calls: DataFrame, stop_points: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Return each day's daytime calls at named stops, numbered within their journey.

    A missing arrival time is filled from the departure time, and vice versa. Station names are
    lowercased so that a station's platforms match regardless of their casing in `stop_points`.
    """
    filled_calls = daily_calls.withColumns(
        {
            f"{prefix}_{event}_time": coalesce(
                f"{prefix}_{event}_time", f"{prefix}_{fallback}_time"
            )
            for prefix in ("exp", "aim")
            for event, fallback in [("arr", "dep"), ("dep", "arr")]
        }
    )
    half_dwell_s = floor_div(whole_seconds_between("exp_arr_time", "exp_dep_time"), 2)
    stations = stop_points.select(
        network.stop_ref("arrid").alias("stop_ref"), lower("arrname").alias("station")
    ).dropna()
    call_order_window = Window.partitionBy(*JOURNEY_KEYS).orderBy(
        "aim_arr_time",
        "aim_dep_time",
        "mean_time",
        "stop_ref",
        "exp_arr_time",
        "exp_dep_time",
    )
    return (
        filled_calls.withColumn(
            "mean_time", add_micros("exp_arr_time", half_dwell_s * MICROS_PER_SECOND)
        )
        .filter(local_date("mean_time", network.time_zone) == col("file_date"))
        .filter(
            local_time_of_day("mean_time", network.time_zone)
            > network.day_start_hour * MICROS_PER_HOUR
        )
        .join(stations, "stop_ref")
        .select(
            *JOURNEY_KEYS,
            (row_number().over(call_order_window) - 1).alias("call_no"),
            "stop_ref",
            "station",
            "mean_time",
            "exp_arr_time",
            "exp_dep_time",
            "aim_arr_time",
            "aim_dep_time",
        )
    )


def observed_journeys(calls: DataFrame) -> DataFrame:
    """Return one row per journey, with arrays of its stations, times and revisited stations."""
    is_revisited = count("*").over(Window.partitionBy(*JOURNEY_KEYS, "station")) > 1
    return (
        calls.withColumn("looped", when(is_revisited, col("station")))
        .groupBy(*JOURNEY_KEYS)
        .agg(
            collect_sorted_structs(
                "call_no", "station", "exp_arr_time", "exp_dep_time"
            ).alias("calls"),
            collect_sorted_set("looped").alias("looped_stations"),
            whole_seconds_between(F.min("exp_dep_time"), F.max("exp_dep_time")).alias(
                "duration_s"
            ),
        )
        .select(
            *JOURNEY_KEYS,
            col("calls.station").alias("stations"),
            col("calls.exp_arr_time").alias("exp_arr_times"),
            col("calls.exp_dep_time").alias("exp_dep_times"),
            "looped_stations",
            "duration_s",
            (col("duration_s") > LONG_JOURNEY_S).alias("is_long"),
        )
    )


def with_visit_flags(calls: DataFrame) -> DataFrame:
    """Flag each journey's `first_visit` and `only_visit` to a station, without an extra shuffle.

    First visits also get `next_station`, the journey's next unvisited station, and `run_s`, the
    running time to it in seconds. `course` is a fingerprint of the stop pattern, shared by journeys
    that call at the same stations in the same order.
    """
    station_window = Window.partitionBy(*JOURNEY_KEYS, "station")
    first_visit_window = Window.partitionBy(*JOURNEY_KEYS, "first_visit").orderBy(
        "call_no"
    )
    next_arrival = lead("exp_arr_time").over(first_visit_window)
    flagged_calls = calls.withColumns(
        {
            "first_visit": col("call_no") == F.min("call_no").over(station_window),
            "only_visit": count("*").over(station_window) == 1,
            "course": struct("call_no", "station"),
        }
    )
    return flagged_calls.withColumns(
        {
            "next_station": when(
                col("first_visit"), lead("station").over(first_visit_window)
            ),
            "run_s": micros_between("exp_dep_time", next_arrival) / MICROS_PER_SECOND,
            "course": set_fingerprint("course", Window.partitionBy(*JOURNEY_KEYS)),
        }
    )
