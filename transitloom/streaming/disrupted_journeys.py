"""Join live calls with live line disruption reports, regardless of arrival order.

Time is bucketed into slots of length `REPORT_TTL`, so a report covers the rest of its own slot and
the start of the next. However often a disruption is reported, two timestamps per slot define when
it is active, and the join is an equi-join on line and slot.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when
from pyspark.sql.streaming import StreamingQuery

from transitloom.execution import scratch_scope
from transitloom.functions.clock import (
    MICROS_PER_HOUR,
    add_micros,
    time_bucket_start,
    utc_date,
)
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.live.calls import flatten_estimated_calls
from transitloom.operators.live.disruptions import flatten_disruptions
from transitloom.sources.store import KeyedTable, TableStore
from transitloom.streaming.runner import start_merge_stream

REPORT_TTL = 4 * MICROS_PER_HOUR

_SLOT_KEYS = ["file_date", "slot", "line_ref"]
_DISRUPTED_JOURNEY_KEYS = ["disruption_id", "line_ref", "journey_ref"]


def _with_time_slot(df: DataFrame, timestamp_column: str) -> DataFrame:
    slot = time_bucket_start(timestamp_column, REPORT_TTL)
    return df.withColumns({"file_date": utc_date(slot), "slot": slot})


def _extract_journey_polls(calls: DataFrame) -> DataFrame:
    past_calls = calls.filter(col("is_past") & col("journey_ref").isNotNull())
    return _with_time_slot(
        past_calls.select("line_ref", "journey_ref", "polled_at"), "polled_at"
    )


def _merge_slot_coverage(covers: DataFrame) -> DataFrame:
    """Merge each disruption's coverage per slot: before `lapses_at` and from `reported_at` on."""
    return covers.groupBy(*_SLOT_KEYS, "disruption_id").agg(
        F.max("lapses_at").alias("lapses_at"), F.min("reported_at").alias("reported_at")
    )


def _build_disrupted_slots(reports: DataFrame, network: Network) -> DataFrame:
    validity_interval = array("end_time", add_micros("end_time", REPORT_TTL))
    bounds = reports.dropna(subset=["id", "start_time"]).select(
        col("id").alias("disruption_id"),
        network.line_ref("line").alias("line_ref"),
        posexplode(validity_interval).alias("bound", "moment"),
    )
    is_start = col("bound") == 0
    timestamp = col("moment")
    coverage_columns = {
        "reported_at": when(is_start, timestamp),
        "lapses_at": when(~is_start, timestamp),
    }
    return (
        _with_time_slot(bounds, "moment")
        .withColumns(coverage_columns)
        .drop("bound", "moment")
    )


JOURNEY_POLLS = KeyedTable("journey_polls", lambda polls: polls.distinct())
DISRUPTED_SLOTS = KeyedTable("disrupted_slots", _merge_slot_coverage)


def update_disrupted_journeys(
    responses: DataFrame,
    stop_points: DataFrame,
    store: TableStore,
    network: Network = DEFAULT_NETWORK,
) -> None:
    """Append the micro-batch to the tables on both sides of the join."""
    with scratch_scope(store.spark):
        polls = _extract_journey_polls(flatten_estimated_calls(responses, stop_points))
        slots = _build_disrupted_slots(flatten_disruptions(responses, network), network)
        store.commit(append={JOURNEY_POLLS: polls, DISRUPTED_SLOTS: slots})


def start_disrupted_journeys(
    responses: DataFrame,
    stop_points: DataFrame,
    store: TableStore,
    every: str | None = None,
    network: Network = DEFAULT_NETWORK,
) -> StreamingQuery:
    """Start updating `disrupted_journeys` from a stream, or union of streams, of both endpoints."""
    merge_batch = partial(
        update_disrupted_journeys, stop_points=stop_points, store=store, network=network
    )
    return start_merge_stream(
        responses, store, "disrupted_journeys", merge_batch, every
    )


def disrupted_journeys(store: TableStore, dates: set[str] | None = None) -> DataFrame:
    """Return journeys that ran during a reported line disruption, with first and last poll times.

    If `dates` is given, only polls from those UTC dates are read.
    """
    polled_at = col("polled_at")
    return (
        store.read(JOURNEY_POLLS, dates)
        .join(store.read(DISRUPTED_SLOTS, dates), _SLOT_KEYS)
        .filter((polled_at < col("lapses_at")) | (polled_at >= col("reported_at")))
        .groupBy(*_DISRUPTED_JOURNEY_KEYS)
        .agg(F.min(polled_at).alias("first_poll"), F.max(polled_at).alias("last_poll"))
    )
