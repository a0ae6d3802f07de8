"""Parse line reports into disruption observations, daily snapshots and episodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count_distinct,
    get,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from transitloom.functions.clock import local_date, parse_local_timestamp
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.rows import collect_sorted_set
from transitloom.sources.responses import (
    LINE_REPORTS,
    SEVERITY_SCHEMA,
    body_part,
    parse_responses,
)

# Reports that don't affect vehicle operations: lift outages and announcements.
IGNORED_TAG = "Ascenseur"
IGNORED_CATEGORY = "Communication"

# The message channels that carry a disruption's title and its full text.
TITLE_CHANNEL = "titre"
MESSAGE_CHANNEL = "moteur"

# Recency sort keys for observations; within a response, the last ranks highest.
_RECENCY_ORDER = ["end_time", "response_id", "disruption_no", "line"]


def _message(disruption: Column, channel: str) -> Column:
    messages = F.filter(
        disruption["messages"], lambda msg: msg["channel"]["name"] == channel
    )
    return get(messages, 0)["text"]


def _current_period_start(disruption: Column, now: Column, time_zone: str) -> Column:
    def get_start_if_current(period: Column) -> Column:
        begin = parse_local_timestamp(period["begin"], time_zone)
        return when(
            now.between(begin, parse_local_timestamp(period["end"], time_zone)), begin
        )

    starts = transform(disruption["application_periods"], get_start_if_current)
    return get(array_compact(starts), 0)


def _sections(disruption: Column, line_id: Column) -> Column:
    def extract_endpoints(impacted: Column) -> Column:
        section = coalesce(
            impacted["impacted_section"], impacted["impacted_rail_section"]
        )
        start, end = section["from"], section["to"]
        is_valid = (
            (impacted["pt_object"]["id"] == line_id)
            & start.isNotNull()
            & end.isNotNull()
        )
        return when(is_valid, struct(start.alias("from_stop"), end.alias("to_stop")))

    sections = array_compact(
        transform(disruption["impacted_objects"], extract_endpoints)
    )
    return coalesce(sections, array())


def flatten_disruptions(
    responses: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Return one row per observation of an active disruption that affects service.

    `end_time` is the poll time; `start_time` is the start of the application period containing it.
    """
    return (
        parse_observations_with_errors(responses, network)
        .filter(col("fault").isNull())
        .drop("fault")
    )


def parse_observations_with_errors(
    responses: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Parse observations, emitting a row with `fault` set per bad response or type mismatch."""
    disruption = col("entry.value")
    tags = coalesce(disruption["tags"], array())
    affects_service = (
        (disruption["status"] == "active")
        & (array_position(tags, IGNORED_TAG) == 0)
        & ~disruption["category"].eqNullSafe(IGNORED_CATEGORY)
    )
    start_time = _current_period_start(disruption, col("polled_at"), network.time_zone)
    disruption_list = body_part("disruptions").elements("disruption")
    entries = parse_responses(responses, LINE_REPORTS).select(
        "response_id",
        "polled_at",
        "line_code",
        "fault",
        posexplode_outer(disruption_list).alias("disruption_no", "entry"),
    )
    return (
        entries.withColumn("fault", coalesce("fault", "entry.fault"))
        .filter(affects_service | col("fault").isNotNull())
        .select(
            "response_id",
            "disruption_no",
            disruption["disruption_id"].alias("id"),
            col("line_code").alias("line"),
            start_time.alias("start_time"),
            col("polled_at").alias("end_time"),
            disruption["cause"].alias("cause"),
            disruption["category"].alias("category"),
            disruption["severity"].try_cast(SEVERITY_SCHEMA).alias("severity"),
            tags.alias("tags"),
            _message(disruption, TITLE_CHANNEL).alias("title"),
            _message(disruption, MESSAGE_CHANNEL).alias("message"),
            _sections(disruption, network.report_line_id("line_code")).alias("from_to"),
            "fault",
        )
    )


def daily_observations(
    observations: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Drop observations without an id, then add `file_date` (the local date) and `first_seen`."""
    return observations.filter(col("id").isNotNull()).select(
        local_date("end_time", network.time_zone).alias("file_date"),
        "*",
        col("end_time").alias("first_seen"),
    )


def newest_disruptions(dated: DataFrame) -> DataFrame:
    """Keep the latest row per day and id, with the day's earliest `first_seen`.

    For incremental updates, union the result with new observations and pass it in again.
    """
    keys = ["file_date", "id"]
    state = struct(
        *(name for name in dated.columns if name not in [*keys, "first_seen"])
    )
    return (
        dated.groupBy(*keys)
        .agg(
            max_by(state, struct(*_RECENCY_ORDER)).alias("newest"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(*keys, "newest.*", "first_seen")
    )


def disruption_episodes(observations: DataFrame) -> DataFrame:
    """Aggregate observations across days and lines into one row per disruption."""
    return (
        observations.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("end_time").alias("first_seen"),
            F.max("end_time").alias("last_seen"),
            F.min("start_time").alias("earliest_start"),
            count_distinct("end_time").alias("polls"),
            collect_sorted_set("line").alias("lines"),
            F.min("severity.priority").alias("top_priority"),
            count_distinct("title").alias("title_versions"),
            max_by("title", struct(*_RECENCY_ORDER)).alias("last_title"),
        )
    )
