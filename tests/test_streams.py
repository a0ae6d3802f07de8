"""Tests that every stream reaches the same final state despite failures and batch replays."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    make_estimated_call,
    make_estimated_journey,
    estimated_timetable,
    line_ref,
    response,
    utc,
    write_data,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql_file
from tests.support.faults import inject_commit_failure
from transitloom.execution import run_concurrently
from transitloom.jobs import collectors as jobs
from transitloom.operators.live.calls import CALL_COLUMNS
from transitloom.sources.store import FOLDERS_PER_COMPACTION
from transitloom.sources.tables import read_table, read_tables
from transitloom.streaming import collectors, delays, disrupted_journeys, progress
from transitloom.streaming.disrupted_journeys import JOURNEY_POLLS
from transitloom.streaming.runner import replay_as_stream

# Maps each query name to the functions that start its stream and read its result from the store.
LIVE_STREAMS = {
    "stream_latest_calls": (
        collectors.start_latest_calls,
        lambda store: store.read(jobs.CALLS).select(*CALL_COLUMNS, "polled_at"),
    ),
    "stream_disruptions": (
        lambda responses, _, store: collectors.start_disruptions_stream(
            responses, store
        ),
        jobs.stored_disruptions,
    ),
    "stream_monitored_calls": (
        collectors.start_monitored_calls,
        lambda store: store.read(jobs.MONITORED_CALLS).drop("file_date"),
    ),
    "stream_line_delay_windows": (delays.start_delay_windows, delays.delay_windows),
    "stream_journey_progress": (
        progress.start_journey_progress,
        progress.journey_progress,
    ),
    "stream_disrupted_journeys": (
        disrupted_journeys.start_disrupted_journeys,
        disrupted_journeys.disrupted_journeys,
    ),
}


def run_with_commit_failures(folder, *start_fns) -> None:
    """Fail the second batch before its commit, then again just after it, then run to completion."""

    def run_all() -> list:
        with ThreadPoolExecutor(len(start_fns)) as pool:
            futures = [pool.submit(start().awaitTermination) for start in start_fns]
        return [future.exception() for future in futures]

    for fail_after_commit in (False, True):
        with inject_commit_failure(folder, 2, fail_after_commit):
            for error in run_all():
                assert isinstance(
                    error, StreamingQueryException
                ) and "Interruption" in str(error)
    assert not any(run_all())


@pytest.fixture(scope="module")
def live_stores(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    responses, stop_points = read_tables(
        spark, odd_dir, "live_responses", "stop_points"
    )
    stream = replay_as_stream(
        responses, "response_id", str(folder / "landing"), batches=4
    )

    def open_store(name: str):
        return jobs.open_daily_store(spark, str(folder / name))

    def make_start_fn(name: str):
        return lambda: LIVE_STREAMS[name][0](stream, stop_points, open_store(name))

    run_with_commit_failures(folder, *map(make_start_fn, LIVE_STREAMS))
    return open_store


@pytest.mark.parametrize("name", LIVE_STREAMS)
def test_live_stream_recovers_from_commit_failures(live_stores, odd_dir, name):
    result = LIVE_STREAMS[name][1](live_stores(name))
    assert_same_rows(collect_rows(result), run_sql_file(name, odd_dir))


def test_unparseable_responses_are_quarantined_exactly_once(live_stores, odd_dir):
    quarantined = live_stores("stream_latest_calls").read(jobs.QUARANTINED_CALLS)
    expected = [
        {"response_id": row["response_id"]}
        for row in run_sql_file("readable_responses", odd_dir)
        if row["endpoint"] == "estimated-timetable" and row["document"] is None
    ]
    assert_same_rows(
        collect_rows(quarantined.filter("reason != 'no_key'").select("response_id")),
        expected,
    )


def test_write_amplification_does_not_grow_with_batch_count(spark, tmp_path):
    departure_time = "2025-03-31T08:00:00Z"
    num_batches = 30
    calls = [
        make_estimated_call(arrid, departure_time, AimedDepartureTime=departure_time)
        for arrid in "ABCDE"
    ]
    bodies = [
        estimated_timetable([make_estimated_journey("X", str(n), calls)])
        for n in range(num_batches)
    ]
    poll_args = "estimated-timetable", utc("2025-03-31T09:00")
    data_dir = write_data(
        tmp_path / "in",
        live_responses=[response(n, *poll_args, body) for n, body in enumerate(bodies)],
        stop_points=[{"arrid": "A", "perimeter_lines": [line_ref("X")]}],
    )
    responses, stop_points = read_tables(
        spark, data_dir, "live_responses", "stop_points"
    )

    def check_writes(table, update_fn, rows_per_batch: int) -> None:
        store = jobs.open_daily_store(spark, f"{tmp_path}/{table}", keep_commits=0)
        write_ratios = []
        folder = Path(store.folder, table.name)
        for batch_no in range(num_batches):
            update_fn(responses.filter(f"response_id = {batch_no}"), stop_points, store)
            files = folder.glob(f"commit={batch_no + 1}-*/*/*.parquet")
            write_ratios.append(
                sum(pq.read_metadata(file).num_rows for file in files) / rows_per_batch
            )
            assert len(list(folder.iterdir())) <= FOLDERS_PER_COMPACTION + 2
        assert sorted(write_ratios) == [1] * 27 + [FOLDERS_PER_COMPACTION + 1] * 3
        assert store.read(table).count() == num_batches * rows_per_batch

    run_concurrently(
        spark,
        lambda: check_writes(jobs.CALLS, jobs.upsert_calls, len(calls)),
        lambda: check_writes(delays.DEPARTURE_DELAYS, delays.update_delays, len(calls)),
        lambda: check_writes(progress.JOURNEY_SESSIONS, progress.update_sessions, 1),
        lambda: check_writes(
            JOURNEY_POLLS, disrupted_journeys.update_disrupted_journeys, 1
        ),
    )
