"""End-to-end CLI tests, from landing files to exported results."""

import json
import struct
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    make_estimated_call,
    make_estimated_journey,
    estimated_timetable,
    line_ref,
    stop,
    stop_monitoring,
    stop_ref,
    timetable,
    make_gtfs_tables,
    write_data,
    make_zip,
)
from tests.support.compare import collect_sorted_values
from transitloom import cli
from transitloom.jobs import collectors


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a CLI command in the test Spark session, expanding @ to the temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(command: str, *extra_args: str) -> None:
        cli.main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in [*command.split(), *extra_args]
            ]
        )

    return run_command


@pytest.fixture
def land(tmp_path):
    def write_landing_file(name: str, content) -> None:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        encoded = (
            content if isinstance(content, bytes) else json.dumps(content).encode()
        )
        (tmp_path / name).write_bytes(encoded)

    return write_landing_file


def test_pipeline_from_responses_to_line_series(spark, run, land, tmp_path):
    register_tables = {
        "stops": (
            [(1, "Port", 7), (2, "Gare", 7), (3, "Lycée", 8)],
            ["arrid", "arrname", "zdaid"],
        ),
        "zones": ([(7, "Centre")], ["zdaid", "zdaname"]),
        "perimeter": ([(line_ref("X"), stop_ref("1"))], ["line", "ns2_stoppointref"]),
    }
    for name, table in register_tables.items():
        spark.createDataFrame(*table).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    calls = [
        make_estimated_call(arrid, f"2025-03-31T08:0{arrid}:00Z") for arrid in "1239"
    ]
    journeys = [make_estimated_journey("X", ref, calls) for ref in ("morning", None)]
    visits = [{"MonitoredCall": {"ExpectedArrivalTime": "2025-03-31T08:01:00Z"}}, {}]
    report = {"disruptions": [{"disruption_id": "works", "status": "active"}]}
    land(
        "polls/estimated-timetable/20250331T090000.json", estimated_timetable(journeys)
    )
    land("polls/stop-monitoring/X/1/20250331T090000.json", stop_monitoring(visits))
    land("polls/stop-monitoring/X/1/20250331T091000.json", stop_monitoring(None))
    land("polls/line-reports/X/20250331T230000.json", report)

    (tmp_path / "old").mkdir()
    run("import-call-files --landing @old --store @live")
    run("import-disruption-files --landing @old --store @live")
    run("import-register --register @stops @zones @perimeter --data @in")
    run("import-responses --landing @polls --data @in")
    run("stream calls --landing @in/live_responses.parquet --data @in --store @live")
    run("list-unused --store @live")
    for collector in ("calls", "monitored-calls", "disruptions"):
        run(f"collect-{collector} --data @in --store @live")
    store = collectors.open_daily_store(spark, f"{tmp_path}/live")
    assert store.read(collectors.CALLS).count() == 4
    assert (
        collect_sorted_values(store.read(collectors.QUARANTINED_CALLS), "reason")
        == [("no_key",)] * 4
    )
    assert collect_sorted_values(
        store.read(collectors.MONITORED_CALLS), "stop_name"
    ) == [("Port",)]
    quarantine_reasons = collect_sorted_values(
        store.read(collectors.QUARANTINED_VISITS), "reason"
    )
    assert quarantine_reasons == [("no_visit_list",), ("visit_without_call",)]
    disruptions = store.read(collectors.DISRUPTIONS)
    assert collect_sorted_values(disruptions, "file_date", "line") == [
        (date(2025, 4, 1), "X")
    ]

    def read_output(name: str, *columns: str) -> list[tuple]:
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        return collect_sorted_values(output_df.select(*columns).distinct(), *columns)

    run("zone-frequency --data @in --calls @live --output @frequency")
    assert read_output("frequency/zones", "frequency_rank", "zdaname") == [
        (1, "Centre"),
        (2, None),
    ]
    assert read_output("frequency/unknown_stops", "stop_ref") == [(stop_ref("9"),)]

    common_args = f"--data @in --calls @live --line {line_ref('X')} --date 2025-03-31"
    run(f"corridor {common_args} --output @corridor --between LYCÉE gare")
    expected = [(0, "lycée", "backward"), (1, "gare", "backward")]
    assert read_output("corridor", "path_index", "station", "direction") == expected

    run(
        f"--manual-link {line_ref('X')} Gare Port 500 time-distance {common_args} --output @series"
    )
    expected = [(-500.0, "port"), (0.0, "gare"), (60.0, "lycée")]
    assert read_output("series", "position_s", "station") == expected

    run("query poll_health --data @in --save @health")
    assert read_output("health", "responses") == [(1,), (2,)]
