"""Ingestion completeness and forecast accuracy metrics for live data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    sha2,
    struct,
    when,
)

from transitloom.execution import repartition_if_underparallelized
from transitloom.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    time_bucket_start,
    whole_seconds_between,
)
from transitloom.functions.numbers import floor_div
from transitloom.operators.live.calls import recency_order
from transitloom.operators.ordered import running_totals
from transitloom.operators.rows import keep_max_by_key
from transitloom.sources.responses import has_failed, with_payload

LATE_AFTER = 10 * MICROS_PER_MINUTE
OUTCOME_WITHIN = 6 * MICROS_PER_HOUR
HORIZON_STEP_MIN = 10


def poll_health(responses: DataFrame) -> DataFrame:
    """Count failed, unparseable, duplicate and late-arriving responses per endpoint and hour.

    A response is late if its poll time is over ten minutes behind that of one ingested earlier.
    """
    hour_start = time_bucket_start("polled_at", MICROS_PER_HOUR).alias("hour_start")
    copies, is_failed = col("copies"), has_failed()
    response_counts = (
        with_payload(repartition_if_underparallelized(responses, "response_id"))
        .groupBy(
            "endpoint",
            "polled_at",
            "line_code",
            "stop_ref",
            "http_status",
            sha2("body", 256).alias("body_digest"),
            col("payload").isNull().alias("unusable"),
        )
        .agg(count("*").alias("copies"))
        .groupBy("endpoint", hour_start)
        .agg(
            F.sum(copies).alias("responses"),
            F.sum(when(is_failed, copies).otherwise(0)).alias("failed"),
            F.sum(when(col("unusable") & ~is_failed, copies).otherwise(0)).alias(
                "unreadable"
            ),
            F.sum(copies - 1).alias("repeated"),
        )
    )
    with_latest_poll = running_totals(
        responses.select("endpoint", "response_id", "polled_at"),
        ["endpoint"],
        ["response_id"],
        maxima={"newest_poll": col("polled_at")},
    )
    late_counts = with_latest_poll.groupBy("endpoint", hour_start).agg(
        count_if(micros_between("polled_at", "newest_poll") > LATE_AFTER).alias(
            "landed_late"
        )
    )
    return response_counts.join(late_counts, ["endpoint", "hour_start"])


def prediction_error_by_horizon(estimated_calls: DataFrame) -> DataFrame:
    """Aggregate forecast errors by line and forecast horizon in minutes.

    The ground truth is the first later poll, within six hours, that reports the call as past.
    """
    call_keys = ["line_ref", "journey_ref", "stop_ref"]
    timed_calls = estimated_calls.select(
        *call_keys,
        "polled_at",
        "response_id",
        "journey_no",
        "call_no",
        "is_past",
        coalesce("exp_dep_time", "exp_arr_time").alias("time"),
    ).dropna(subset=[*call_keys, "time"])
    reports = keep_max_by_key(timed_calls, [*call_keys, "polled_at"], recency_order())

    lookahead_window = Window.partitionBy(*call_keys).orderBy(desc("polled_at"))
    outcome = F.min(when(col("is_past"), struct("polled_at", "time"))).over(
        lookahead_window
    )
    horizon_bin = floor_div(
        micros_between("polled_at", "time"), HORIZON_STEP_MIN * MICROS_PER_MINUTE
    )
    error = whole_seconds_between("outcome.time", "time")
    return (
        reports.withColumn("outcome", outcome)
        .filter(~col("is_past"))
        .filter(micros_between("polled_at", "outcome.polled_at") <= OUTCOME_WITHIN)
        .groupBy("line_ref", (horizon_bin * HORIZON_STEP_MIN).alias("horizon_min"))
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("mean_error_s"),
            avg(F.abs(error)).alias("mean_abs_error_s"),
            F.max(F.abs(error)).alias("max_abs_error_s"),
        )
    )
