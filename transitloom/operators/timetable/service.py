"""Scheduled service metrics: volume, headways, gaps and speed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    median,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
    zip_with,
)

from transitloom.execution import run_concurrently, materialize
from transitloom.functions.codes import BOARDING_RULES, label
from transitloom.functions.geo import distance_m, on_globe
from transitloom.operators.gathering import collect_sorted
from transitloom.operators.rows import set_fingerprint, collect_sorted_set, union_all
from transitloom.operators.timetable import calendars
from transitloom.operators.timetable.calendars import DAY_TYPE_KEYS, SERVICE_KEYS
from transitloom.operators.timetable.snapshots import deduplicate_by_id
from transitloom.operators.timetable.stop_times import (
    CALL_ORDER,
    TRIP_KEYS,
    trip_window,
    parse_call_times,
)
from transitloom.sources.gtfs import SNAPSHOT_KEYS, Feed

_STOP_KEYS = [*SNAPSHOT_KEYS, "stop_id"]


def aggregate_route_daily_service(feed: Feed) -> DataFrame:
    """Aggregate trip count, call count, service span and vehicle time per route and day.

    Trips are pre-aggregated per service before being expanded to service dates.
    """
    trip_spans = (
        parse_call_times(feed.stop_times)
        .groupBy(*TRIP_KEYS)
        .agg(
            count("*").alias("calls"),
            F.min(least("arrival_s", "departure_s")).alias("first_s"),
            F.max(greatest("arrival_s", "departure_s")).alias("last_s"),
        )
    )
    trips = (
        calendars.published_trips(feed)
        .filter(col("route_id").isNotNull())
        .join(trip_spans, TRIP_KEYS, "left")
        .withColumns(
            {"trips": lit(1), "vehicle_seconds": col("last_s") - col("first_s")}
        )
        .fillna(0, ["calls", "vehicle_seconds"])
    )
    agg_exprs = [
        F.sum("trips").alias("trips"),
        F.sum("calls").alias("calls"),
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
        F.sum("vehicle_seconds").alias("vehicle_seconds"),
    ]
    service_totals = trips.groupBy(*SERVICE_KEYS, "route_id").agg(*agg_exprs)
    service_days = calendars.expand_by_service_date(
        service_totals, feed, calendars.effective_windows(feed)
    )
    return service_days.groupBy("slug", "service_date", "route_id").agg(*agg_exprs)


def _aggregate_departures_by_service(feed: Feed) -> DataFrame:
    """Count `departures` per service and stop, and collect their distinct times as `seconds`."""
    call_columns = [*CALL_ORDER, "stop_id", "departure_s", "pickup_type"]
    non_final_calls = F.slice("calls", 1, size("calls") - 1)
    departures = (
        collect_sorted(
            parse_call_times(feed.stop_times), TRIP_KEYS, call_columns, "calls"
        )
        .join(calendars.published_trips(feed), TRIP_KEYS)
        .select(*SERVICE_KEYS, inline(non_final_calls))
        .filter(~label("pickup_type", BOARDING_RULES).eqNullSafe("forbidden"))
        .dropna(subset=["stop_id", "departure_s"])
    )
    group_keys = [*SERVICE_KEYS, "stop_id"]
    return collect_sorted(
        departures, group_keys, ["departure_s"], "calls", _STOP_KEYS
    ).select(
        *group_keys,
        size("calls").cast("bigint").alias("departures"),
        array_distinct("calls.departure_s").alias("seconds"),
    )


def _deduplicate_day_types(
    services_by_kind: DataFrame, day_types: calendars.DayTypes
) -> DataFrame:
    """Keep one day type per stop `kind` and combination of active services, one row per service.

    `days` holds the number of days with that combination, indexed by weekday.
    """
    weekday = F.weekday("first_day")
    weekday_counts = [
        F.sum(col("days") * (weekday == day).cast("int")) for day in range(7)
    ]
    day_counts = day_types.intervals.groupBy(*DAY_TYPE_KEYS).agg(
        array(*weekday_counts).alias("days")
    )
    service_day_types = (
        day_types.services.join(day_counts, DAY_TYPE_KEYS)
        .groupBy(*SERVICE_KEYS)
        .agg(collect_list(struct("day_type", "days")).alias("day_types"))
    )
    # Rows are exploded after this shuffle, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        services_by_kind.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        services_by_kind.join(service_day_types, SERVICE_KEYS)
        .repartition(num_partitions, *SNAPSHOT_KEYS, "kind")
        .select(*SERVICE_KEYS, "kind", inline("day_types"))
        .groupBy(*DAY_TYPE_KEYS, "kind", "days")
        .agg(collect_sorted_set("service_id").alias("mix"))
        .groupBy(*SNAPSHOT_KEYS, "kind", "mix")
        .agg(
            F.min("day_type").alias("day_type"),
            array(*(F.sum(get("days", day)) for day in range(7))).alias("days"),
        )
        .select(*DAY_TYPE_KEYS, "kind", "days", explode("mix").alias("service_id"))
    )


def stop_scheduled_headways(feed: Feed) -> DataFrame:
    """Compute scheduled headways per stop and weekday (1 is Monday) over the full history.

    A stop's departures are sorted once per distinct combination of active services, and the
    result is weighted by the number of days with that combination.
    """
    # Stops with the same set of services get the same `kind` and share service combinations.
    service_fingerprint = set_fingerprint(
        "service_id", over=Window.partitionBy(*_STOP_KEYS)
    )
    service_departures, day_types = run_concurrently(
        feed.spark,
        lambda: materialize(
            _aggregate_departures_by_service(feed).withColumn(
                "kind", service_fingerprint
            )
        ),
        lambda: calendars.day_types(feed, calendars.effective_windows(feed)),
    )
    services_by_kind = service_departures.select(*SERVICE_KEYS, "kind").distinct()

    # Each array holds the departure times for one stop on one day.
    seconds = col("seconds")
    headways_s = zip_with(
        seconds, F.slice(seconds, 2, size(seconds)), lambda a, b: b - a
    )
    daily_stats = (
        service_departures.join(
            _deduplicate_day_types(services_by_kind, day_types), [*SERVICE_KEYS, "kind"]
        )
        .repartition("slug", "stop_id")
        .groupBy(*_STOP_KEYS, "day_type", "days")
        .agg(
            F.sum("departures").alias("departures"),
            sort_array(flatten(collect_list(seconds))).alias("seconds"),
        )
        .withColumn("max_gap_s", zeroifnull(array_max(headways_s)))
        .withColumn("span_s", array_max(seconds) - array_min(seconds))
        .select("*", posexplode("days").alias("weekday", "day_count"))
    )
    day_count = col("day_count")
    headway_count = col("departures") - 1
    return (
        daily_stats.filter(day_count > 0)
        .groupBy("slug", "stop_id", (col("weekday") + 1).alias("weekday"))
        .agg(
            F.sum(day_count).alias("days_served"),
            F.sum(day_count * col("departures")).alias("departures"),
            try_divide(
                F.sum(day_count * col("span_s")), F.sum(day_count * headway_count)
            ).alias("mean_gap_s"),
            F.max(when(headway_count > 0, col("max_gap_s"))).alias("max_gap_s"),
        )
    )


def find_service_gaps(feed: Feed) -> DataFrame:
    """Find ranges of consecutive days with no scheduled trips within each dataset's history."""
    windows = calendars.effective_windows(feed)
    date_ranges = windows.groupBy("slug").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    used_services = calendars.published_trips(feed).select(*SERVICE_KEYS).distinct()
    service_days = calendars.expand_by_service_date(used_services, feed, windows)
    day_flags = [
        calendars.expand_periods_to_days(date_ranges, "slug"),
        calendars.expand_periods_to_days(windows, "slug").withColumn(
            "governed", lit(True)
        ),
        service_days.select("slug", "service_date", lit(True).alias("served")),
    ]
    gap_days = (
        union_all(day_flags)
        .groupBy("slug", "service_date")
        .agg(bool_or("governed").alias("governed"), bool_or("served").alias("served"))
        .filter(col("served").isNull())
    )
    # Gaps and islands: with at most one row per dataset and date, the date minus the row number
    # is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("slug").orderBy("service_date"))
    return (
        gap_days.withColumn("stretch", unix_date("service_date") - row_number)
        .groupBy("slug", "stretch")
        .agg(
            F.min("service_date").alias("gap_start"),
            F.max("service_date").alias("gap_end"),
            count("*").alias("days"),
            count_if(col("governed").isNull()).alias("uncovered_days"),
        )
        .drop("stretch")
    )


def compute_segment_speeds(feed: Feed) -> DataFrame:
    """Compute median running time, distance and speed between consecutive stops of each route."""
    window = trip_window()
    run_times = parse_call_times(feed.stop_times).select(
        *TRIP_KEYS,
        col("stop_id").alias("from_stop_id"),
        lead("stop_id").over(window).alias("to_stop_id"),
        (lead("arrival_s").over(window) - col("departure_s")).alias("run_s"),
    )
    segment_keys = ["route_id", "from_stop_id", "to_stop_id"]
    segments = (
        run_times.filter(col("run_s") >= 0)
        .join(deduplicate_by_id(feed.trips, "trip_id", "route_id"), TRIP_KEYS)
        .dropna(subset=segment_keys)
        .groupBy(*SNAPSHOT_KEYS, *segment_keys)
        .agg(count("*").alias("runs"), median("run_s").alias("median_run_s"))
    )
    stop_coords = deduplicate_by_id(
        feed.stops, "stop_id", "stop_lat", "stop_lon"
    ).filter(on_globe(col("stop_lat"), col("stop_lon")))
    for end in ("from", "to"):
        endpoint_coords = stop_coords.toDF(
            *SNAPSHOT_KEYS, f"{end}_stop_id", f"{end}_lat", f"{end}_lon"
        )
        segments = segments.join(
            endpoint_coords, [*SNAPSHOT_KEYS, f"{end}_stop_id"], "left"
        )
    distance = distance_m(
        col("from_lat"), col("from_lon"), col("to_lat"), col("to_lon")
    )
    return segments.select(
        "slug",
        "snapshot_at",
        *segment_keys,
        "runs",
        "median_run_s",
        distance.alias("distance_m"),
    ).withColumn("speed_kmh", try_divide(3.6 * col("distance_m"), "median_run_s"))
