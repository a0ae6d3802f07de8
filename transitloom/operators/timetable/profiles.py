"""Stop time profiling: HyperLogLog cardinality estimates and stop clustering by service hours."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_entries,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from transitloom.execution import materialize
from transitloom.functions.numbers import truncated_div
from transitloom.operators.timetable.snapshots import get_latest_snapshots
from transitloom.operators.timetable.stop_times import (
    TRIP_KEYS,
    trip_window,
    parse_call_times,
)
from transitloom.sources.gtfs import Feed

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_HOURS = range(24)
_CENTROID_TOLERANCE = 0.002


def approx_distinct_patterns(stop_times: DataFrame) -> DataFrame:
    """Count trips and calls, and estimate distinct stops and patterns, per dataset and overall.

    A pattern is represented by a hash of its stops and their positions to avoid building arrays.
    """
    stop_position_hash = xxhash64("place", col("stop_id").isNull(), "stop_id")
    calls = (
        stop_times.filter(col("trip_id").isNotNull())
        .withColumn("place", row_number().over(trip_window()))
        .withColumn(
            "pattern", bit_xor(stop_position_hash).over(Window.partitionBy(*TRIP_KEYS))
        )
    )
    is_first_call = col("place") == 1
    sketch_inputs = {
        "distinct_stops": when(col("stop_id").isNotNull(), xxhash64("stop_id")),
        "distinct_patterns": when(is_first_call, col("pattern")),
    }
    dataset_counts = materialize(
        calls.groupBy("slug").agg(
            count_if(is_first_call).alias("trips"),
            count("*").alias("calls"),
            *(
                hll_sketch_estimate(hll_sketch_agg(value, _SKETCH_BITS)).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    # Datasets share no stops or patterns, so their distinct counts can be summed.
    overall_counts = dataset_counts.agg(
        lit("all").alias("level"),
        lit("*").alias("slug"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ["trips", "calls", *sketch_inputs]
        ),
    )
    return dataset_counts.select(lit("dataset").alias("level"), "*").unionByName(
        overall_counts
    )


def compute_hourly_departure_shares(feed: Feed) -> DataFrame:
    """Compute the share of each stop's departures per hour of day in the latest snapshots."""
    hour = truncated_div(col("departure_s"), 3600) % len(_HOURS)
    counts = (
        parse_call_times(feed.only(get_latest_snapshots(feed.stop_times)).stop_times)
        .dropna(subset=["stop_id", "departure_s"])
        .groupBy("slug", "stop_id", hour.alias("hour"))
        .count()
        .groupBy("slug", "stop_id")
        .agg(
            F.sum("count").alias("calls"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
    )
    shares = transform(
        lit(list(_HOURS)),
        lambda h: zeroifnull(try_element_at("by_hour", h)) / col("calls"),
    )
    return counts.select("slug", "stop_id", "calls", shares.alias("hour_shares"))


def cluster_service_profiles(
    shares: DataFrame, num_clusters: int = 6, attempts: int = 20
) -> DataFrame:
    """Assign a `cluster_id` by running k-means on `hour_shares`.

    Retries with a new seed if a cluster is empty, and raises `RuntimeError` if all `attempts` fail.
    """
    shares = materialize(shares)
    features = array_to_vector("hour_shares")
    profiles = materialize(shares.groupBy("hour_shares").count()).withColumn(
        "features", features
    )
    expected_clusters = min(num_clusters, profiles.count())
    if expected_clusters < 2:
        return shares.withColumn("cluster_id", lit(0))
    kmeans = KMeans(
        k=num_clusters, maxIter=100, tol=_CENTROID_TOLERANCE, weightCol="count"
    )
    for seed in range(attempts):
        model = kmeans.setSeed(seed).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            break
    else:
        raise RuntimeError(
            f"None of {attempts} attempts filled all {expected_clusters} clusters."
        )
    clustered = model.transform(shares.withColumn("features", features))
    return clustered.select(*shares.columns, col("prediction").alias("cluster_id"))
