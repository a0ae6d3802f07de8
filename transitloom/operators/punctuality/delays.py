"""Punctuality and headway metrics, and delay breakdowns by segment and disruption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    grouping_id,
    inline,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
)

from transitloom.functions.clock import (
    MICROS_PER_HOUR,
    local_hour,
    time_bucket_start,
    whole_seconds_between,
)
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.ordered import number_rows, running_totals
from transitloom.operators.punctuality.calls import (
    RUN_KEYS,
    SEGMENT_KEYS,
    journey_legs,
    measured_calls,
    measured_delay,
)
from transitloom.operators.rows import union_all

# A call is late if it is delayed by at least this many seconds.
LATE_S = 300

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def line_punctuality(calls: DataFrame) -> DataFrame:
    """Compute daily punctuality, cancellations and long-train share for each line."""
    delay = col("measured_s")
    is_first_row = (
        row_number().over(Window.partitionBy(*RUN_KEYS).orderBy("stop_ref")) == 1
    )
    # The exact percentile stores one count per distinct delay value rather than every row.
    p90 = expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY measured_s)")
    return (
        calls.withColumns(
            {"measured_s": measured_delay(), "opens_journey": is_first_row}
        )
        .groupBy("service_date", "line_ref")
        .agg(
            count("*").alias("calls"),
            count_if("opens_journey").alias("journeys"),
            count_if("cancelled").alias("cancelled_calls"),
            count(delay).alias("measured_calls"),
            avg((delay < LATE_S).cast("int")).alias("on_time_share"),
            avg(delay).alias("mean_delay_s"),
            p90.cast("long").alias("p90_delay_s"),
            avg(col("longtrain").cast("int")).alias("long_train_share"),
        )
    )


def observed_headways(calls: DataFrame) -> DataFrame:
    """Compute observed headways per platform and the expected wait for a randomly arriving rider.

    Calls are sorted within hourly buckets that are then combined, so no task sorts a whole day.
    """
    platform_keys = ["service_date", "line_ref", "stop_ref"]
    hour_window = Window.partitionBy(*platform_keys, "hour").orderBy("call_time")
    gap = col("gap_s")
    boundary_gap = col("seam_s")
    hourly_stats = (
        calls.filter(~col("cancelled"))
        .withColumn("hour", time_bucket_start("call_time", MICROS_PER_HOUR))
        .withColumn(
            "gap_s",
            whole_seconds_between(lag("call_time").over(hour_window), "call_time"),
        )
        .fillna(0, ["gap_s"])
        .groupBy(*platform_keys, "hour")
        .agg(
            count("*").alias("calls"),
            F.min("call_time").alias("first_call"),
            F.max("call_time").alias("last_call"),
            F.sum(gap).alias("total_s"),
            F.sum(gap * gap).alias("squares"),
            F.max(gap).alias("longest_s"),
        )
    )
    prev_last_call = lag("last_call").over(
        Window.partitionBy(*platform_keys).orderBy("hour")
    )
    total_s = F.sum(col("total_s") + boundary_gap)
    sum_squares = F.sum(col("squares") + boundary_gap * boundary_gap)
    return (
        hourly_stats.withColumn(
            "seam_s", whole_seconds_between(prev_last_call, "first_call")
        )
        .fillna(0, ["seam_s"])
        .groupBy(*platform_keys)
        .agg(
            F.sum("calls").alias("calls"),
            try_divide(total_s, F.sum("calls") - 1).alias("mean_gap_s"),
            F.max(greatest("longest_s", boundary_gap)).alias("max_gap_s"),
            try_divide(sum_squares, 2 * total_s).alias("expected_wait_s"),
        )
        .filter(col("calls") >= 2)
    )


def segment_delay_gain(calls: DataFrame) -> DataFrame:
    """Aggregate the delay gained per segment and rank each line's segments by total gain."""
    segments = (
        journey_legs(calls)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("legs"),
            F.sum("gain_s").alias("total_gain_s"),
            avg("gain_s").alias("mean_gain_s"),
            F.max("gain_s").alias("max_gain_s"),
        )
    )
    order_by = [desc("total_gain_s"), "from_stop_ref", "to_stop_ref"]
    return number_rows(segments, ["line_ref"], order_by, "loss_rank", 1)


def approx_delay_quantiles(
    calls: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Estimate delay percentiles by line and local hour, with totals under line '*' and hour -1."""
    quantiles = percentile_approx("delay_s", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    level = get(lit(["line_hour", "line", "hour", "all"]), grouping_id().cast("int"))
    return (
        measured_calls(calls)
        .withColumn("local_hour", local_hour("call_time", network.time_zone))
        .cube("line_ref", "local_hour")
        .agg(
            level.alias("level"),
            count("*").alias("calls"),
            quantiles.alias("quantiles"),
        )
        .fillna({"line_ref": "*", "local_hour": -1})
        .select(
            "level",
            "line_ref",
            "local_hour",
            "calls",
            col("quantiles")[0].alias("p50_s"),
            col("quantiles")[1].alias("p90_s"),
            col("quantiles")[2].alias("p99_s"),
        )
    )


def disruption_delay_impact(
    observations: DataFrame, calls: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Compute delays and cancellations per disruption, with the line's undisrupted mean delay.

    Calls and disruption boundaries are unioned into one timeline per line. A disruption's totals
    are the running totals at its end minus those at its start, which avoids a range join.
    """
    episode_keys = ["id", "line", "start_time", "end_time"]
    metric_cols = ["calls", "cancelled_calls", "measured", "delay_sum"]
    # For equal timestamps, starts (+1) sort before calls (0), and calls before ends (-1).
    bounds = array(
        struct(col("start_time").alias("at"), lit(1).alias("opens")),
        struct(col("end_time").alias("at"), lit(-1).alias("opens")),
    )
    episode_bounds = (
        observations.groupBy("id", "line", "start_time")
        .agg(F.max("end_time").alias("end_time"))
        .dropna()
        .select(
            *episode_keys, network.line_ref("line").alias("line_ref"), inline(bounds)
        )
    )
    call_stats = calls.groupBy("line_ref", col("call_time").alias("at")).agg(
        count("*").alias("calls"),
        count_if("cancelled").alias("cancelled_calls"),
        count(measured_delay()).alias("measured"),
        F.sum(measured_delay()).alias("delay_sum"),
    )
    timeline = running_totals(
        union_all([episode_bounds, call_stats]).fillna(0, ["opens", *metric_cols]),
        ["line_ref"],
        ["at", desc("opens")],
        sums={f"{name}_so_far": col(name) for name in ["opens", *metric_cols]},
    )

    boundary_sign = col("opens")
    episode_totals = (
        timeline.filter(boundary_sign != 0)
        .groupBy("line_ref", *episode_keys)
        .agg(
            *(
                F.sum(-boundary_sign * col(f"{name}_so_far")).alias(name)
                for name in metric_cols
            )
        )
    )
    baseline = (
        timeline.filter(col("opens_so_far") == 0)
        .groupBy("line_ref")
        .agg(
            try_divide(F.sum("delay_sum"), F.sum("measured")).alias("baseline_delay_s")
        )
    )
    return episode_totals.join(baseline, "line_ref", "left").select(
        *episode_keys,
        "calls",
        "cancelled_calls",
        try_divide("delay_sum", "measured").alias("mean_delay_s"),
        "baseline_delay_s",
    )
