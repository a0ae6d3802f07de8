"""Tests that landing file imports never lose, duplicate, reorder or silently drop records."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support.builders import (
    make_estimated_call,
    make_estimated_journey,
    estimated_timetable,
    line_ref,
    read_rows,
    response,
    stop_ref,
    utc,
    write_data,
)
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql_file,
    collect_sorted_values,
)
from tests.support.faults import Interruption, inject_commit_failure
from transitloom.jobs import collectors
from transitloom.jobs.collectors import (
    CALL_FILES,
    CALLS,
    DISRUPTIONS,
    QUARANTINED_DISRUPTIONS,
)
from transitloom.jobs.imports import import_call_files, import_disruption_files
from transitloom.operators.lines.observations import observed_calls
from transitloom.operators.live.health import poll_health
from transitloom.sources import landing
from transitloom.sources.tables import read_table, read_tables


def write_file(path, *rows: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows)), path)


def call(arrid: str, dest_name: str) -> dict:
    return {
        "journey_ref": "morning",
        "stop_ref": stop_ref(arrid),
        "dest_name": dest_name,
    }


def test_infers_file_date_from_file_name(spark, sample_dir, tmp_path):
    calls = pq.read_table(f"{sample_dir}/daily_calls.parquet")
    table_dir = tmp_path / "daily_calls.parquet"
    table_dir.mkdir()
    for day in calls["file_date"].unique():
        day_calls = calls.filter(pc.field("file_date") == day)
        pq.write_table(
            day_calls.drop_columns("file_date"), table_dir / f"{day}.parquet"
        )
    calls_df = read_table(spark, str(tmp_path), "daily_calls")
    observed_df = observed_calls(calls_df, read_table(spark, sample_dir, "stop_points"))
    assert_same_rows(
        collect_rows(observed_df), run_sql_file("observed_calls", sample_dir)
    )

    store = collectors.open_daily_store(spark, str(tmp_path / "store"))
    for _ in range(2):
        collectors.import_daily_calls(calls_df, store)
    assert store.read(CALLS).count() == len(read_rows(sample_dir, "daily_calls"))

    write_file(table_dir / "backup.parquet", call("A", "anywhere"))
    with pytest.raises(PySparkException, match="No date for the calls in .*backup"):
        read_table(spark, str(tmp_path), "daily_calls").collect()


def test_call_import_is_idempotent_and_reloads_modified_files(spark, tmp_path):
    landing_dir = tmp_path / "files"
    store_dir = str(tmp_path / "store")
    write_file(
        landing_dir / "2025-03-30.parquet", call("A", "twice"), call("A", "twice")
    )
    write_file(
        landing_dir / "2025-03-31.parquet", call("A", "early"), call("C", "withdrawn")
    )
    write_file(landing_dir / "2025-02-30.parquet", call("A", "on no day"))
    write_file(landing_dir / "2025-03-27.parquet", {"another": "table"})
    (landing_dir / "2025-03-28.parquet").write_bytes(b"deliberately not Parquet")
    (landing_dir / "2025-03-29.parquet").touch()
    import_call_files(spark, str(landing_dir), store_dir)

    journey = make_estimated_journey(
        "X", "morning", [make_estimated_call("A", "2025-03-31T08:00:00Z")]
    )
    body = estimated_timetable([journey])
    poll = response(1, "estimated-timetable", utc("2025-03-31T09:00"), body)
    stop_points = [{"arrid": "A", "perimeter_lines": [line_ref("X")]}]
    data_dir = write_data(
        tmp_path / "data", live_responses=[poll], stop_points=stop_points
    )
    inputs = read_tables(spark, data_dir, "live_responses", "stop_points")
    collectors.collect_estimated_calls(*inputs, store_dir)

    write_file(landing_dir / "2025-03-31.parquet", call("A", "late"), call("B", "late"))
    with inject_commit_failure(tmp_path, 3), pytest.raises(Interruption):
        import_call_files(spark, str(landing_dir), store_dir)
    assert collectors.open_daily_store(spark, store_dir).read(CALLS).count() == 4
    for _ in range(2):
        store = import_call_files(spark, str(landing_dir), store_dir)

    assert store.commits == 3
    assert collect_sorted_values(
        store.read(CALLS), "file_date", "dest_name", "response_id"
    ) == [
        (date(2025, 3, 30), "twice", None),
        (date(2025, 3, 30), "twice", None),
        (date(2025, 3, 31), None, 1),
        (date(2025, 3, 31), "late", None),
    ]
    assert collect_sorted_values(
        store.read(CALL_FILES), "file_name", "reason", "run_no"
    ) == [
        ("2025-02-30.parquet", "undated", 1),
        ("2025-03-27.parquet", "unreadable", 1),
        ("2025-03-28.parquet", "unreadable", 1),
        ("2025-03-29.parquet", "unreadable", 1),
        ("2025-03-30.parquet", None, 1),
        ("2025-03-31.parquet", None, 3),
    ]


def test_invalid_rewrite_preserves_stored_calls_and_run_number(spark, tmp_path):
    paths = [tmp_path / "files" / f"2025-03-2{day}.parquet" for day in range(4)]
    for path in paths:
        write_file(path, call("A", "kept"))
    import_call_files(spark, str(tmp_path / "files"), str(tmp_path / "store"))

    pq.write_table(pa.table({"another": pa.array([], pa.string())}), paths[0])
    paths[1].write_bytes(b"deliberately not Parquet")
    write_file(paths[2], call("A", "mistyped") | {"longtrain": "yes"})
    pq.write_table(pq.read_table(paths[3]).slice(0, 0), paths[3])
    store = import_call_files(spark, str(tmp_path / "files"), str(tmp_path / "store"))
    assert collect_sorted_values(store.read(CALLS), "dest_name") == [("kept",)] * 3
    import_log = collect_sorted_values(
        store.read(CALL_FILES), "file_date", "reason", "run_no"
    )
    assert [entry[1:] for entry in import_log] == [*[("unreadable", 1)] * 3, (None, 2)]


def test_disruption_upsert_updates_only_when_end_time_is_later(spark, tmp_path):
    # This local time falls in the DST gap of the test suite's time zone.
    gap_time = datetime(2025, 3, 9, 2, 30)

    def write_and_import(title: str, **end_times: datetime):
        section = {
            "from": {"id": "1", "name": "Port"},
            "to": {"id": "2", "name": "Gare"},
        }
        row = {"start": gap_time, "title": title, "from_to": [section]}
        rows = [
            row | {"id": id_, "end": end}
            for id_, end in (end_times | {None: gap_time}).items()
        ]
        write_file(tmp_path / "files/traffic-2025-03-10.parquet", *rows)
        return import_disruption_files(
            spark, str(tmp_path / "files"), str(tmp_path / "store")
        )

    one_second = timedelta(seconds=1)
    write_and_import("first", earlier=gap_time, later=gap_time, tied=gap_time)
    store = write_and_import(
        "second",
        earlier=gap_time - one_second,
        later=gap_time + one_second,
        tied=gap_time,
    )
    disruptions = store.read(DISRUPTIONS)
    expected = [("earlier", "first"), ("later", "second"), ("tied", "first")]
    assert collect_sorted_values(disruptions, "id", "title") == expected
    row = collect_rows(disruptions)[0]
    assert (row["file_date"], row["start_time"]) == (
        date(2025, 3, 10),
        utc("2025-03-09T02:30"),
    )
    assert row["from_to"][0]["to_stop"] == {"id": "2", "name": "Gare"}
    assert set(
        collect_sorted_values(store.read(QUARANTINED_DISRUPTIONS), "reason")
    ) == {("no_id",)}


def test_on_time_polls_from_files_are_not_flagged_late(spark, tmp_path):
    (tmp_path / "estimated-timetable").mkdir()
    for name in ["notes", *(f"20250331T{hour:02}0000" for hour in range(24))]:
        (tmp_path / f"estimated-timetable/{name}.json").write_text("{}")
    responses, rejected = landing.read_response_files(spark, str(tmp_path))
    assert (
        collect_sorted_values(poll_health(responses), "responses", "landed_late")
        == [(1, 0)] * 24
    )
    [(path, reason)] = rejected.collect()
    assert path.endswith("notes.json") and reason == "unknown_name"


def test_missing_catalog_ids_are_assigned_in_publication_order(spark, tmp_path):
    times = [
        "some day",
        *(f"2025-0{month}-01T00:00:00Z" for month in (4, 1, 3, 2, 6, 5)),
    ]
    history = [
        {"updated_at": time, "payload": {"permanent_url": time}} for time in times
    ]
    (tmp_path / "datasets.json").write_text(
        json.dumps([{"slug": "town", "history": history}])
    )
    catalog, rejected = landing.read_catalog(
        spark, f"{tmp_path}/datasets.json", str(tmp_path)
    )
    assert [
        ts.month
        for _, ts in collect_sorted_values(catalog, "resource_id", "updated_at")
    ] == [*range(1, 7)]
    assert collect_sorted_values(rejected, "permanent_url", "reason") == [
        ("some day", "no_publication_time")
    ]
