"""Streaming entry points for the three real-time collectors."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from transitloom.jobs import collectors
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.sources.store import TableStore
from transitloom.streaming.runner import start_merge_stream


def start_latest_calls(
    responses: DataFrame,
    stop_points: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the latest observation of each past call into the daily files."""
    merge_batch = partial(collectors.upsert_calls, stop_points=stop_points, store=store)
    return start_merge_stream(responses, store, collectors.CALLS, merge_batch, every)


def start_disruptions_stream(
    responses: DataFrame,
    store: TableStore,
    every: str | None = None,
    network: Network = DEFAULT_NETWORK,
) -> StreamingQuery:
    """Start a stream that upserts disruptions into the daily files."""
    merge_batch = partial(collectors.upsert_disruptions, store=store, network=network)
    return start_merge_stream(
        responses, store, collectors.DISRUPTIONS, merge_batch, every
    )


def start_monitored_calls(
    responses: DataFrame,
    stop_points: DataFrame,
    store: TableStore,
    every: str | None = None,
    network: Network = DEFAULT_NETWORK,
) -> StreamingQuery:
    """Start a stream that appends each past call at a monitored stop exactly once."""
    merge_batch = partial(
        collectors.append_monitored_calls,
        stop_points=stop_points,
        store=store,
        network=network,
    )
    return start_merge_stream(
        responses, store, collectors.MONITORED_CALLS, merge_batch, every
    )
