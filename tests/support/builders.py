"""Builders for small test inputs. All names, IDs and texts in the tests are synthetic."""

import csv
import io
import json
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from transitloom.sources.gtfs import FILE_FIELDS, WEEKDAYS
from transitloom.sources.tables import SCHEMAS

Files = dict[str, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def line_ref(code: str) -> str:
    return f"NET:Line::{code}:"


def stop_ref(arrid: str) -> str:
    return f"NET:StopPoint:Q:{arrid}:"


def write_data(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir` as Parquet. Omitted tables are empty; omitted values are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        fields = (column.split() for column in schema_ddl.split(","))
        schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def stop(
    stop_id: str | None, name: str | None = None, parent: str | None = None, **overrides
) -> dict:
    defaults = {"stop_name": name or stop_id, "stop_lat": 45.0, "stop_lon": 5.0}
    return {"stop_id": stop_id, "parent_station": parent} | defaults | overrides


def make_stop_times(trip_id: str, *calls: tuple) -> list[dict]:
    """Build stop times from `(stop_id, arrival[, departure])`; departure defaults to arrival."""
    return [
        {
            "trip_id": trip_id,
            "stop_id": stop_id,
            "arrival_time": times[0],
            "departure_time": times[-1],
            "stop_sequence": stop_sequence,
        }
        for stop_sequence, (stop_id, *times) in enumerate(calls)
    ]


def make_daily_service(service_id: str, start_date: str, end_date: str) -> dict:
    period = {"service_id": service_id, "start_date": start_date, "end_date": end_date}
    return period | dict.fromkeys(WEEKDAYS, 1)


def timetable(**overrides: list[dict]) -> Files:
    """Build a valid timetable with one trip from A to B; `overrides` replace whole files."""
    return {
        "agency": [{"agency_id": "agency", "agency_name": "Agency"}],
        "routes": [{"route_id": "route", "route_type": 3, "agency_id": "agency"}],
        "stops": [stop("A"), stop("B")],
        "trips": [{"trip_id": "trip", "route_id": "route", "service_id": "daily"}],
        "stop_times": make_stop_times("trip", ("A", "08:00:00"), ("B", "08:10:00")),
        "calendar": [make_daily_service("daily", "20250101", "20250430")],
    } | overrides


def make_gtfs_tables(
    snapshots: list[tuple[str, datetime, Files]],
) -> dict[str, list[dict]]:
    """Build the `gtfs_*` tables from the given snapshots."""
    return {
        f"gtfs_{name}": [
            record | {"slug": slug, "snapshot_at": published_at, "line_no": line_no}
            for slug, published_at, files in snapshots
            for line_no, record in enumerate(files.get(name, []), 1)
        ]
        for name in FILE_FIELDS
    }


def to_csv_text(
    name: str, records: list[dict], without: tuple[str, ...] = (), **csv_options
) -> str:
    buffer = io.StringIO()
    columns = [field.name for field in FILE_FIELDS[name] if field.name not in without]
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **csv_options)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def to_csv_entries(files: Files) -> dict[str, str]:
    return {
        f"{name}.txt": to_csv_text(name, records) for name, records in files.items()
    }


def make_zip(entries: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in entries.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_resource(
    resource_id: int, published_at: datetime, archive: bytes | None, **overrides
) -> dict:
    """Build a catalog row for a transit dataset whose latest update is this archive."""
    return {
        "resource_id": resource_id,
        "slug": "town",
        "dataset_type": "public-transit",
        "dataset_updated": published_at,
        "updated_at": published_at,
        "payload_format": "GTFS",
        "permanent_url": f"https://example.invalid/{resource_id}.zip",
        "archive": archive,
    } | overrides


def response(
    response_id: int, endpoint: str, polled_at: datetime, body, **overrides
) -> dict:
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "polled_at": polled_at,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def make_estimated_call(
    arrid: str | None, departure: str | None = None, **overrides
) -> dict:
    ref = {"value": stop_ref(arrid)} if arrid else None
    return {"StopPointRef": ref, "ExpectedDepartureTime": departure} | overrides


def make_estimated_journey(
    line_code: str, journey_ref: str | None, calls: list | None
) -> dict:
    return {
        "LineRef": {"value": line_ref(line_code)},
        "DatedVehicleJourneyRef": {"value": journey_ref},
        "EstimatedCalls": {"EstimatedCall": calls},
    }


def estimated_timetable(*frames: list) -> dict:
    version_frames = [{"EstimatedVehicleJourney": journeys} for journeys in frames]
    deliveries = [{"EstimatedJourneyVersionFrame": version_frames}]
    return {"Siri": {"ServiceDelivery": {"EstimatedTimetableDelivery": deliveries}}}


def stop_monitoring(journeys: list | None) -> dict:
    visits = journeys and [{"MonitoredVehicleJourney": journey} for journey in journeys]
    deliveries = [{"MonitoredStopVisit": visits}]
    return {"Siri": {"ServiceDelivery": {"StopMonitoringDelivery": deliveries}}}
