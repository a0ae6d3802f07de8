"""Encode stop times as deduplicated stop sequences and timings, and decode them again.

The stop times, by far the largest file, are shuffled once, into one row per trip. All later steps
work on the distinct patterns, or on trips whose arrays have been replaced by a hash.
"""

import hashlib
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    get,
    isnotnull,
    lag,
    posexplode,
    transform,
    zip_with,
)

from transitloom.execution import register_pickle_by_value
from transitloom.functions.clock import clock_text
from transitloom.functions.codes import BOARDING_RULES, label
from transitloom.operators.gathering import collect_sorted_lists
from transitloom.operators.timetable.stop_times import (
    aggregate_calls_by_trip,
    parse_call_times,
)
from transitloom.operators.timetable.versions import (
    merge_versions,
    resolve_history_ids,
    with_version_id,
)
from transitloom.sources.gtfs import SNAPSHOT_KEYS

register_pickle_by_value(sys.modules[__name__])

SEQUENCE_ATTRIBUTES = ["stop_ids", "pickup_types", "drop_off_types"]
TIMING_ATTRIBUTES = ["sequence_id", "stopping_times", "between_stop_times"]

_ARRAY_COLUMNS = [*SEQUENCE_ATTRIBUTES, "stopping_times", "between_stop_times"]
# Within a snapshot, a stop pattern is keyed by the lowest trip id that uses it.
_PATTERN_KEYS = [*SNAPSHOT_KEYS, "pattern_trip"]
_TIMED_PATTERN_KEYS = [*SNAPSHOT_KEYS, "profile_key"]
_PROFILE_SCHEMA = """
    start_time int, stop_ids array<string>, pickup_types array<int>, drop_off_types array<int>,
    stopping_times array<int>, between_stop_times array<int>, profile_key binary"""
_NULL_INT_SENTINEL = 2**32


def _hash_profiles(
    strings: pa.Array, int_columns: list[pa.Array], offsets: np.ndarray
) -> pa.Array:
    """Hash each trip's strings and integers to 128 bits to avoid reshuffling the full arrays."""
    columns = [pc.binary_length(strings), *int_columns]
    matrix = np.column_stack(
        [column.cast(pa.int64()).fill_null(_NULL_INT_SENTINEL) for column in columns]
    )
    lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), strings.fill_null("")
    )
    concatenated = pc.binary_join(lists, "").cast(pa.binary()).to_pylist()
    digests = [
        hashlib.sha256(
            b"%d:%b%b" % (end - start, matrix[start:end].tobytes(), text)
        ).digest()[:16]
        for (start, end), text in zip(pairwise(offsets.tolist()), concatenated)
    ]
    return pa.array(digests, pa.binary())


def _build_profile_batch(
    trips: pa.RecordBatch, calls: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    arrivals = calls["arrival_s"]
    departures = calls["departure_s"]
    next_indices = np.arange(1, len(calls) + 1)
    next_arrivals = arrivals.take(
        pa.array(next_indices, mask=np.isin(next_indices, offsets))
    )
    durations = [
        pc.subtract(departures, arrivals),
        pc.subtract(next_arrivals, departures),
    ]
    stop_ids = calls["stop_id"]
    int_columns = [calls["pickup_type"], calls["drop_off_type"], *durations]
    profile_keys = _hash_profiles(stop_ids.cast(pa.string()), int_columns, offsets)

    trip_indices = np.arange(len(trips))
    indexed_keys = pa.table(
        {name: trips[name] for name in SNAPSHOT_KEYS}
        | {"key": profile_keys, "place": trip_indices}
    )
    first_occurrences = indexed_keys.group_by(
        [*SNAPSHOT_KEYS, "key"], use_threads=False
    ).aggregate([("place", "min")])
    masked_indices = pa.array(
        trip_indices, mask=~np.isin(trip_indices, first_occurrences["place_min"])
    )
    profiles = trips.append_column("start_time", arrivals.take(offsets[:-1]))
    for name, values in zip(_ARRAY_COLUMNS, [stop_ids, *int_columns]):
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        profiles = profiles.append_column(name, lists.take(masked_indices))
    return profiles.append_column("profile_key", profile_keys)


def build_trip_profiles(stop_times: DataFrame) -> DataFrame:
    """Build one row per trip with its start time, stop and duration arrays, and their hash.

    The arrays may be null if a trip with a lower id in the same snapshot has the same hash.
    """
    columns = ["stop_id", "pickup_type", "drop_off_type", "arrival_s", "departure_s"]
    return aggregate_calls_by_trip(
        parse_call_times(stop_times), columns, _build_profile_batch, _PROFILE_SCHEMA
    )


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Keep one profile per snapshot and hash.

    `first_trip` is the lowest trip id with that profile, and `pattern_trip` is the lowest trip id
    with the same stop pattern.
    """
    # Sorting by the hash first avoids comparing the arrays of different patterns.
    pattern_window = Window.partitionBy(
        "slug", "stops_hash", *SNAPSHOT_KEYS[1:], *SEQUENCE_ATTRIBUTES
    )
    ordered_window = pattern_window.orderBy("profile_key", "first_trip")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        profiles.filter(isnotnull("stop_ids"))
        .select(
            *SNAPSHOT_KEYS,
            *_ARRAY_COLUMNS,
            "profile_key",
            col("trip_id").alias("first_trip"),
        )
        .withColumn("stops_hash", F.hash(*SEQUENCE_ATTRIBUTES))
        .withColumns(
            {
                "pattern_trip": F.min("first_trip").over(unbounded_window),
                "key_before": lag("profile_key").over(ordered_window),
            }
        )
        .filter(~col("profile_key").eqNullSafe(col("key_before")))
        .drop("stops_hash", "key_before")
    )


def extract_snapshot_patterns(
    distinct_profiles: DataFrame, stop_periods: DataFrame
) -> DataFrame:
    """Return each snapshot's distinct stop patterns with history stop ids and boarding labels."""
    calls = (
        distinct_profiles.filter(col("first_trip") == col("pattern_trip"))
        .select("*", posexplode("stop_ids").alias("call_no", "stop_id"))
        .select(
            *_PATTERN_KEYS,
            "call_no",
            "stop_id",
            get("pickup_types", "call_no").alias("pickup_type"),
            get("drop_off_types", "call_no").alias("drop_off_type"),
        )
    )
    resolved_calls = resolve_history_ids(calls, "stop_id", stop_periods)
    call_columns = ["call_no", "stop_id", "pickup_type", "drop_off_type"]
    return collect_sorted_lists(resolved_calls, _PATTERN_KEYS, call_columns).select(
        *_PATTERN_KEYS,
        col("stop_id").alias("stop_ids"),
        *(
            transform(column, lambda code: label(code, BOARDING_RULES)).alias(
                f"{column}s"
            )
            for column in ("pickup_type", "drop_off_type")
        ),
    )


def merge_sequences(patterns: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a sequence for each stop pattern not seen before."""
    return merge_versions(
        patterns, stored, "sequence_id", SEQUENCE_ATTRIBUTES, "pattern_trip"
    )


def extract_snapshot_timings(
    distinct_profiles: DataFrame, patterns: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Return each snapshot's distinct duration arrays per stop pattern, with the `sequence_id`."""
    patterns_with_ids = with_version_id(
        patterns, sequences, "sequence_id", SEQUENCE_ATTRIBUTES
    )
    sequence_ids = patterns_with_ids.select(*_PATTERN_KEYS, "sequence_id")
    return distinct_profiles.join(sequence_ids, _PATTERN_KEYS).drop(
        "pattern_trip", *SEQUENCE_ATTRIBUTES
    )


def merge_timings(timed_patterns: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a timing for each new combination of sequence and durations."""
    return merge_versions(
        timed_patterns, stored, "timing_id", TIMING_ATTRIBUTES, "first_trip"
    )


def with_schedule_ids(
    trips: DataFrame, timed_patterns: DataFrame, timings: DataFrame
) -> DataFrame:
    """Replace each trip's profile hash with its `timing_id` and `sequence_id`."""
    patterns_with_ids = with_version_id(
        timed_patterns, timings, "timing_id", TIMING_ATTRIBUTES
    )
    schedule_ids = patterns_with_ids.select(
        *_TIMED_PATTERN_KEYS, "timing_id", "sequence_id"
    )
    return trips.join(schedule_ids, _TIMED_PATTERN_KEYS, "left").drop("profile_key")


def with_profile_keys(encoded_trips: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join the scalar profile columns to encoded trips; they are null for trips without calls."""
    profile_keys = profiles.drop(*_ARRAY_COLUMNS).withColumnRenamed(
        "trip_id", "original_trip_id"
    )
    return encoded_trips.join(
        profile_keys, [*SNAPSHOT_KEYS, "original_trip_id"], "left"
    )


def _exclusive_prefix_sums(lists: pa.Array) -> pa.Array:
    """Compute each list's exclusive prefix sums; a sum is null if any preceding value is null."""
    flat_values = lists.flatten()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        totals = np.cumsum(values, dtype=np.int64) - values
        return totals - totals[np.repeat(offsets[:-1], lengths)]

    null_mask = sum_preceding(flat_values.is_null().to_numpy(zero_copy_only=False)) > 0
    sums = pa.array(sum_preceding(flat_values.fill_null(0).to_numpy()), mask=null_mask)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), sums)


def restore_stop_times(
    trips: DataFrame, sequences: DataFrame, timings: DataFrame
) -> DataFrame:
    """Decode the history tables into one row per trip and call.

    Durations are summed once per timing rather than once per trip, and calls are exploded only
    after the last shuffle. A null duration makes all subsequent times in the trip null.
    """
    array_columns = [*SEQUENCE_ATTRIBUTES, "stopping_times", "elapsed"]
    arrival_deltas = zip_with(
        "stopping_times", "between_stop_times", lambda dwell, travel: dwell + travel
    )
    elapsed = arrow_udf(_exclusive_prefix_sums, "array<bigint>")(arrival_deltas)
    schedules = timings.withColumn("elapsed", elapsed).join(
        sequences, ["slug", "sequence_id"]
    )
    calls = trips.join(schedules, ["slug", "timing_id"]).select(
        "slug",
        "trip_id",
        "start_time",
        posexplode(arrays_zip(*array_columns)).alias("call_no", "call"),
    )

    arrival = (col("start_time") + col("call.elapsed")).cast("int")
    departure = arrival + col("call.stopping_times")
    return calls.select(
        "slug",
        "trip_id",
        "call_no",
        col("call.stop_ids").alias("stop_id"),
        col("call.pickup_types").alias("pickup_type"),
        col("call.drop_off_types").alias("drop_off_type"),
        arrival.alias("arrival_s"),
        departure.alias("departure_s"),
        clock_text(arrival).alias("arrival_time"),
        clock_text(departure).alias("departure_time"),
    )
