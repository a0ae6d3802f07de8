"""Resolve the active services and the effective snapshot for each date."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from transitloom.execution import with_columns_computed_once, materialize
from transitloom.functions.clock import parse_compact_date, utc_date
from transitloom.functions.numbers import floor_div, floor_to_multiple
from transitloom.operators.gathering import collect_sorted
from transitloom.operators.rows import set_fingerprint, union_all
from transitloom.operators.timetable.snapshots import deduplicate_by_id
from transitloom.sources.gtfs import SNAPSHOT_KEYS, WEEKDAYS, Feed

SERVICE_KEYS = [*SNAPSHOT_KEYS, "service_id"]
DAY_TYPE_KEYS = [*SNAPSHOT_KEYS, "day_type"]

# GTFS exception_type values.
DAY_ADDED = 1
DAY_REMOVED = 2

# Sets of days are bit masks over blocks of eight weeks, with bit 0 for a block's first Monday.
_BLOCK_DAYS = 56
_WEEKLY_REPEAT_MASK = sum(1 << day for day in range(0, _BLOCK_DAYS, 7))
_ALL_WEEKDAYS_MASK = 0b1111111
_FIRST_MONDAY_OF_1970 = 4
# Long periods are exploded into days in chunks (eras) of about ten years, never all at once.
_ERA_DAYS = 64 * _BLOCK_DAYS


def _calendar_rules(feed: Feed) -> DataFrame:
    """Normalize weekly calendars and exceptions to periods with added and removed weekday masks."""
    weekday_bits = [
        when(col(day) == 1, 1 << bit).otherwise(0) for bit, day in enumerate(WEEKDAYS)
    ]
    dates = {name: parse_compact_date(col(name)) for name in ("start_date", "end_date")}
    weekly = with_columns_computed_once(feed.calendar, dates).select(
        *SERVICE_KEYS, *dates, sum(weekday_bits).alias("adds")
    )

    exception_type = col("exception_type")
    exceptions = with_columns_computed_once(
        feed.calendar_dates, {"end_date": parse_compact_date(col("date"))}
    ).select(
        *SERVICE_KEYS,
        col("end_date").alias("start_date"),
        "end_date",
        when(exception_type == DAY_ADDED, _ALL_WEEKDAYS_MASK).alias("adds"),
        when(exception_type == DAY_REMOVED, _ALL_WEEKDAYS_MASK).alias("removes"),
    )
    return (
        union_all([weekly, exceptions])
        .dropna(subset=["start_date", "end_date"])
        .withColumn("start_date", greatest("start_date", utc_date("snapshot_at")))
    )


def service_windows(feed: Feed) -> DataFrame:
    """Return each snapshot's validity window, starting no earlier than its publication date.

    Snapshots without a valid date are omitted. Expired ones have `last_day` before `first_day`.
    """
    return (
        _calendar_rules(feed)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day")
        )
    )


def _with_successor_cutoff(windows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep non-empty windows that start before all later snapshots, and add their cutoff date.

    The cutoff, `eve`, is the day before the earliest start of a later snapshot, or null if none.
    """
    # Window partitions stay small: one row per snapshot, regardless of dataset size.
    later_snapshots = (
        Window.partitionBy("slug")
        .orderBy(*map(desc, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.filter(col("first_day") <= col("last_day"))
        .withColumn("eve", date_sub(F.min("first_day").over(later_snapshots), 1))
        .filter(isnull("eve") | (col("first_day") <= col("eve")))
    )


def truncate_at_successors(
    windows: DataFrame, order: Sequence[str] = ("snapshot_no",)
) -> DataFrame:
    """Truncate each window to end before any later snapshot starts, dropping empty windows."""
    with_cutoff = _with_successor_cutoff(windows, order)
    return with_cutoff.withColumn("last_day", least("last_day", "eve")).drop("eve")


def override_windows(windows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the date range in which each snapshot overrides earlier ones, even after it expires.

    The range ends when a later snapshot starts; `last_day` is null if there is none.
    """
    return (
        _with_successor_cutoff(windows, order)
        .withColumn("last_day", col("eve"))
        .drop("eve")
    )


def effective_windows(feed: Feed) -> DataFrame:
    """Return each snapshot's effective date range as a materialized DataFrame."""
    return materialize(truncate_at_successors(service_windows(feed)))


def _low_bits_mask(num_bits: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), num_bits) - 1


def _block_start(day: Column) -> Column:
    return (
        floor_to_multiple(day - _FIRST_MONDAY_OF_1970, _BLOCK_DAYS)
        + _FIRST_MONDAY_OF_1970
    )


def _with_run_boundaries(feed: Feed, windows: DataFrame) -> DataFrame:
    """Add `borders`: the start of each run of identical blocks in a window, and the last run's end.

    Blocks only change where a period starts or ends, so each rule adds at most four boundaries.
    """

    def get_block_boundaries(*date_columns: str) -> Column:
        blocks = [_block_start(unix_date(name)) for name in date_columns]
        return array(*blocks, *(block + _BLOCK_DAYS for block in blocks))

    rule_boundaries = (
        _calendar_rules(feed)
        .select(
            *SNAPSHOT_KEYS,
            explode(get_block_boundaries("start_date", "end_date")).alias("border"),
        )
        .groupBy(*SNAPSHOT_KEYS)
        .agg(collect_set("border").alias("borders"))
    )
    window_bounds = get_block_boundaries("first_day", "last_day")
    inner_bounds = F.filter(
        "borders",
        lambda day: day.between(array_min(window_bounds), array_max(window_bounds)),
    )
    boundaries = sort_array(array_union(inner_bounds, window_bounds))
    return windows.join(rule_boundaries, SNAPSHOT_KEYS).withColumn(
        "borders", boundaries
    )


def _service_blocks(
    feed: Feed, windows: DataFrame | None, at_borders: bool = False
) -> DataFrame:
    """Return a bit mask of active `days` for each service and `block_start`.

    If `at_borders` is set, return only the first block of each run in the windows.
    """
    rules = _calendar_rules(feed)
    if windows is not None:
        rules = rules.join(windows, SNAPSHOT_KEYS).withColumns(
            {
                "start_date": greatest("start_date", "first_day"),
                "end_date": least("end_date", "last_day"),
            }
        )
    start = unix_date("start_date")
    end = unix_date("end_date")
    block = col("block_start")
    if at_borders:
        blocks = F.filter("borders", lambda day: day.between(_block_start(start), end))
    else:
        blocks = sequence(_block_start(start), end, lit(_BLOCK_DAYS))
    first_bit = greatest(start - block, lit(0))
    period_mask = _low_bits_mask(
        least(end - block + 1, lit(_BLOCK_DAYS))
    ) - _low_bits_mask(first_bit)
    added, removed = (
        zeroifnull(
            bit_or(period_mask.bitwiseAND(col(mask_column) * _WEEKLY_REPEAT_MASK))
        )
        for mask_column in ("adds", "removes")
    )
    return (
        rules.filter(col("service_id").isNotNull() & (start <= end))
        .withColumn("block_start", explode(blocks))
        .groupBy(*SERVICE_KEYS, "block_start")
        .agg(added.bitwiseAND(bitwise_not(removed)).alias("days"))
        .filter(col("days") != 0)
    )


def _explode_block_days(blocks: DataFrame) -> DataFrame:
    service_date = date_from_unix_date(col("block_start") + col("bit"))
    return (
        blocks.withColumn("bit", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1))))
        .filter(bit_get("days", "bit") == 1)
        .withColumn("service_date", service_date)
        .drop("block_start", "days", "bit")
    )


def expand_by_service_date(df: DataFrame, feed: Feed, windows: DataFrame) -> DataFrame:
    """Repeat each row for every `service_date` within `windows` on which its service runs."""
    return _explode_block_days(df.join(_service_blocks(feed, windows), SERVICE_KEYS))


def service_days(feed: Feed, windows: DataFrame | None = None) -> DataFrame:
    """Return a row per snapshot, `service_date` and active `service_id`, within `windows` if given.

    Periods and exceptions are combined as bit masks, so the daily rows are never shuffled.
    """
    return _explode_block_days(_service_blocks(feed, windows)).select(
        *SNAPSHOT_KEYS, "service_date", "service_id"
    )


def _split_into_eras(periods: DataFrame) -> DataFrame:
    """Split each period from `first_day` to `last_day` into chunks of at most `_ERA_DAYS` days."""
    first = unix_date("first_day")
    last = unix_date("last_day")
    starts = explode(sequence(first, last, lit(_ERA_DAYS)))
    start = date_from_unix_date("era_start")
    era_bounds = {
        "first_day": start,
        "last_day": least("last_day", date_add(start, _ERA_DAYS - 1)),
    }
    return (
        periods.withColumn("era_start", starts)
        .withColumns(era_bounds)
        .drop("era_start")
    )


def _explode_dates(periods: DataFrame, step: int) -> DataFrame:
    days = sequence(unix_date("first_day"), unix_date("last_day"), lit(step))
    exploded = periods.withColumn("service_date", explode(days))
    return exploded.withColumn("service_date", date_from_unix_date("service_date"))


def expand_periods_to_days(periods: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` for every `service_date` from `first_day` to `last_day`.

    Periods are split and repartitioned first, so they are exploded in parallel.
    """
    num_partitions = periods.sparkSession.sparkContext.defaultParallelism
    eras = _split_into_eras(periods).repartition(num_partitions, *columns, "first_day")
    return _explode_dates(eras, 1).select(*columns, "service_date")


def governing_snapshots(feed: Feed) -> DataFrame:
    """Return the effective snapshot and its active service count for each dataset and day."""
    windows = effective_windows(feed)
    return (
        union_all(
            [
                service_days(feed, windows),
                expand_periods_to_days(windows, *SNAPSHOT_KEYS),
            ]
        )
        .groupBy("slug", "service_date", "snapshot_at")
        .agg(count("service_id").alias("active_services"))
    )


class DayTypes(NamedTuple):
    """Dates grouped by their set of active services; `day_type` is the group's earliest date.

    A year has few distinct sets, so computing per day type is much cheaper than per day.
    Each row of `intervals` assigns a type to every 56th day from `first_day` to `last_day`. These
    dates share a weekday, and `days` is their count. The row count scales with the calendar's
    rules rather than its length. `services` lists each active `service_id` per day type.
    """

    intervals: DataFrame
    services: DataFrame


def day_types(feed: Feed, windows: DataFrame) -> DayTypes:
    """Compute the day types within `windows`, evaluating one block per run of identical blocks."""
    windows = materialize(_with_run_boundaries(feed, windows))
    active_services = _explode_block_days(
        materialize(_service_blocks(feed, windows, at_borders=True))
    )
    runs = windows.select(
        "*", posexplode("borders").alias("place", "block_start")
    ).withColumns(
        {
            "run_days": get("borders", col("place") + 1) - col("block_start"),
            "days": _low_bits_mask(lit(_BLOCK_DAYS)),
        }
    )
    day = col("service_date")
    first_block_days = _explode_block_days(runs).filter(
        day.between(col("first_day"), col("last_day"))
    )
    intervals = materialize(
        union_all(
            [active_services, first_block_days.select(*SNAPSHOT_KEYS, day, "run_days")]
        )
        .groupBy(*SNAPSHOT_KEYS, day)
        .agg(
            set_fingerprint("service_id").alias("services"),
            F.max("run_days").alias("run_days"),
        )
        .select(
            *SNAPSHOT_KEYS,
            F.min(day)
            .over(Window.partitionBy(*SNAPSHOT_KEYS, "services"))
            .alias("day_type"),
            day.alias("first_day"),
            date_add(day, col("run_days") - _BLOCK_DAYS).alias("last_day"),
            floor_div(col("run_days"), _BLOCK_DAYS).alias("days"),
        )
    )
    first_intervals = intervals.filter(col("first_day") == col("day_type"))
    candidate_services = active_services.withColumnRenamed("service_date", "day_type")
    return DayTypes(
        intervals, candidate_services.join(first_intervals, DAY_TYPE_KEYS, "left_semi")
    )


def daily_trip_lists(
    types: DayTypes, trips: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Return the active `trip_ids` for every date in `types`, sorted by `order` and then by id.

    Dates are exploded last, after each day type's eras have been repartitioned across all tasks.
    """
    columns = [*order, "trip_id"]
    # A service joins to many day types, so pack its trips into a single row of flat arrays first.
    trips_by_service = collect_sorted(trips, SERVICE_KEYS, columns, "trips").withColumn(
        "trips", struct(*(col("trips")[name].alias(name) for name in columns))
    )
    active_trips = arrays_zip(
        *(flatten(col("trips")[name]).alias(name) for name in columns)
    )
    trip_lists = (
        types.services.join(trips_by_service, SERVICE_KEYS)
        .repartition(*DAY_TYPE_KEYS)
        .groupBy(*DAY_TYPE_KEYS)
        .agg(collect_list("trips").alias("trips"))
        .select(*DAY_TYPE_KEYS, sort_array(active_trips)["trip_id"].alias("trip_ids"))
    )
    eras = (
        _split_into_eras(types.intervals)
        .groupBy(
            *DAY_TYPE_KEYS, floor_div(unix_date("first_day"), _ERA_DAYS).alias("era")
        )
        .agg(collect_list(struct("first_day", "last_day")).alias("intervals"))
        .join(trip_lists, DAY_TYPE_KEYS, "left")
        # With the groupBy's key order, Spark would reuse its shuffle and coalesce the partitions.
        .repartition(
            trips.sparkSession.sparkContext.defaultParallelism, "era", *DAY_TYPE_KEYS
        )
    )
    days = _explode_dates(
        eras.select(*SNAPSHOT_KEYS, "trip_ids", inline("intervals")), _BLOCK_DAYS
    )
    trip_ids = coalesce("trip_ids", array()).alias("trip_ids")
    return days.select(*SNAPSHOT_KEYS, "service_date", trip_ids)


def published_trips(feed: Feed) -> DataFrame:
    """Deduplicate each snapshot's trips by the publisher's `trip_id`, keeping the first record."""
    return deduplicate_by_id(
        feed.trips, "trip_id", "route_id", "service_id", "direction_id"
    )


def running_trips(feed: Feed, windows: DataFrame) -> DataFrame:
    """Return one row per trip and date within `windows` on which it runs."""
    return expand_by_service_date(published_trips(feed), feed, windows)
