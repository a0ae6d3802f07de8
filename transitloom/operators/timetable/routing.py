"""Earliest-arrival routing over a timetable, with unlimited transfers."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from transitloom.execution import materialize
from transitloom.operators.graph import frontier, kernels
from transitloom.operators.graph.tasks import rows_per_task, run_kernel
from transitloom.operators.rows import (
    collect_sorted_structs,
    split_by_group_size,
    union_all,
)
from transitloom.operators.timetable import calendars
from transitloom.operators.timetable.stop_times import TRIP_KEYS, stop_time_features
from transitloom.sources.gtfs import Feed

# GTFS transfer types that allow walking. A null transfer type is treated as 0.
WALKABLE_TRANSFER_TYPES = [0, 1, 2]

_SEARCH_KEYS = ["slug", "origin_stop_id"]
# Approximate number of origins that share one copy of their dataset's timetable.
_ORIGINS_PER_BLOCK = 64


def build_day_connections(feed: Feed, day: datetime.date) -> DataFrame:
    """Build a materialized table of the calls and walking transfers from each `stop_id` on `day`.

    Call rows have `trip_id`, `call_no`, `board_s` and `leave_s`. The last two are null where pickup
    or drop-off, respectively, is forbidden. Walking transfer rows have `to_stop_id` and `walk_s`.
    """
    date = lit(day)
    windows = (
        calendars.effective_windows(feed)
        .filter(date.between(col("first_day"), col("last_day")))
        .withColumns({"first_day": date, "last_day": date})
    )
    feed = feed.only(windows)
    active_calls = feed.stop_times.join(
        calendars.running_trips(feed, windows), TRIP_KEYS, "left_semi"
    )
    can_board, can_alight = (
        ~col(rule).eqNullSafe("forbidden") for rule in ("pickup_type", "drop_off_type")
    )
    calls = stop_time_features(active_calls.filter(col("stop_id").isNotNull())).select(
        "slug",
        "stop_id",
        "trip_id",
        "call_no",
        when(can_board, col("departure_s")).alias("board_s"),
        when(can_alight, col("arrival_s")).alias("leave_s"),
    )
    walks = (
        feed.transfers.dropna(subset=["from_stop_id", "to_stop_id"])
        .filter(
            coalesce(
                "from_route_id", "to_route_id", "from_trip_id", "to_trip_id"
            ).isNull()
        )
        .filter(zeroifnull("transfer_type").isin(WALKABLE_TRANSFER_TYPES))
        .groupBy("slug", col("from_stop_id").alias("stop_id"), "to_stop_id")
        .agg(F.min(greatest("min_transfer_time", lit(0))).alias("walk_s"))
    )
    return materialize(union_all([calls, walks]))


def find_busiest_stops(connections: DataFrame) -> DataFrame:
    """Return the stop with the most calls in each dataset as `origin_stop_id`."""
    counts = (
        connections.filter(col("trip_id").isNotNull())
        .groupBy("slug", "stop_id")
        .count()
    )
    busiest_stop_id = F.min(struct(-col("count"), "stop_id"))["stop_id"]
    return counts.groupBy("slug").agg(busiest_stop_id.alias("origin_stop_id"))


def _search_in_tasks(
    connections: DataFrame, origins: DataFrame, start_s: int
) -> DataFrame:
    is_call = col("trip_id").isNotNull()
    call = struct("trip_id", "call_no", "stop_id", "board_s", "leave_s")
    walk = struct("stop_id", "to_stop_id", "walk_s")
    timetables = connections.groupBy("slug").agg(
        sort_array(collect_list(when(is_call, call))).alias("calls"),
        collect_list(when(~is_call, walk)).alias("walks"),
    )
    block_id = pmod(xxhash64("origin_stop_id"), ceil(col("count") / _ORIGINS_PER_BLOCK))
    origin_blocks = (
        origins.join(origins.groupBy("slug").count(), "slug")
        .groupBy("slug", block_id.alias("block"))
        .agg(collect_sorted_structs("origin_stop_id").alias("origins"))
    )
    kernel_input = timetables.join(origin_blocks.drop("block"), "slug")
    kernel = partial(kernels.earliest_arrivals, start_s=start_s)
    output_schema = "origin_stop_id string, stop_id string, arrival_s bigint"
    return run_kernel(
        kernel_input, ["slug"], kernel, output_schema, split_by=["origins"]
    )


def _search_by_joins(
    connections: DataFrame, origins: DataFrame, start_s: int
) -> DataFrame:
    state_keys = [*_SEARCH_KEYS, "stop_id"]
    trip_keys = [*_SEARCH_KEYS, "trip_id"]
    stop_keys = ["slug", "stop_id"]
    calls = connections.filter(col("trip_id").isNotNull())
    walks = connections.filter(col("trip_id").isNull())
    can_board = col("board_s") >= col("arrival_s")
    preceding_window = (
        Window.partitionBy(*trip_keys)
        .orderBy("call_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def expand_frontier(improved_arrivals: DataFrame) -> DataFrame:
        boardable_trips = (
            calls.join(improved_arrivals, stop_keys)
            .filter(can_board)
            .select(*trip_keys)
            .distinct()
        )
        ride_arrivals = (
            calls.join(boardable_trips, ["slug", "trip_id"])
            .join(improved_arrivals, state_keys, "left")
            .withColumn(
                "aboard_since",
                F.min(when(can_board, col("board_s"))).over(preceding_window),
            )
            .filter(col("leave_s") >= col("aboard_since"))
            .select(*state_keys, "leave_s")
        )
        walk_arrivals = walks.join(improved_arrivals, stop_keys).select(
            *_SEARCH_KEYS, "to_stop_id", col("arrival_s") + col("walk_s")
        )
        return ride_arrivals.union(walk_arrivals).toDF(*state_keys, "arrival_s")

    initial_arrivals = origins.join(
        connections.select("slug").distinct(), "slug"
    ).withColumns(
        {"stop_id": col("origin_stop_id"), "arrival_s": lit(start_s).cast("long")}
    )
    return frontier.minimize(initial_arrivals, state_keys, "arrival_s", expand_frontier)


def compute_earliest_arrivals(
    feed: Feed,
    day: datetime.date,
    start_s: int,
    origins: DataFrame | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Compute the earliest arrival, in seconds, at each stop reachable from each origin on `day`.

    Journeys start at `start_s`. `origins` has `slug` and `origin_stop_id`, and defaults to each
    dataset's busiest stop. Daily timetables within the per-task row limit are searched in memory,
    by blocks of origins. Larger ones fall back to iterative joins, one leg per iteration.
    """
    connections = build_day_connections(feed, day)
    origins = (
        find_busiest_stops(connections)
        if origins is None
        else origins.select(*_SEARCH_KEYS).distinct()
    )
    origins = materialize(origins)
    small_groups, large_groups = split_by_group_size(
        connections, ["slug"], rows_per_task(feed.spark, task_rows)
    )
    arrivals = _search_in_tasks(small_groups, origins, start_s)
    if large_groups is not None:
        arrivals = arrivals.unionByName(
            _search_by_joins(materialize(large_groups), origins, start_s)
        )
    return arrivals.select("slug", "stop_id", "origin_stop_id", "arrival_s")
