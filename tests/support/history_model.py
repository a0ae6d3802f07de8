"""Pure-Python reference model of the timetable history, used to verify the Spark jobs."""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from tests.support.builders import Files, read_rows
from transitloom.functions import codes
from transitloom.operators.timetable.history import HISTORY_SCHEMAS
from transitloom.sources.gtfs import FILE_FIELDS, REQUIRED_FILES, WEEKDAYS


def seconds(clock: str | None) -> int | None:
    match = re.fullmatch(r"([0-9]{1,3}):([0-9]{1,3}):([0-9]{1,3})", clock or "")
    return match and int(match[1]) * 3600 + int(match[2]) * 60 + int(match[3])


def day_of(text: str | None) -> date | None:
    digits = (text or "").strip()
    try:
        return date.fromisoformat(digits) if re.fullmatch("[0-9]{8}", digits) else None
    except ValueError:
        return None


def _calendar_rules(files: Files) -> list[tuple[date, date, dict]]:
    rules = [(row["start_date"], row["end_date"], row) for row in files["calendar"]]
    rules += [(row["date"], row["date"], row) for row in files["calendar_dates"]]
    return [
        (day_of(a), day_of(b), row) for a, b, row in rules if day_of(a) and day_of(b)
    ]


def services_by_day(files: Files, published_at: datetime) -> dict[date, set[str]]:
    """Map each date the snapshot covers, from publication onwards, to its active service IDs."""
    rules, days = _calendar_rules(files), {}
    day = max(
        min((start for start, _, _ in rules), default=date.max), published_at.date()
    )
    while day <= max((end for _, end, _ in rules), default=date.min):
        ids_by_type = defaultdict(set)
        for start, end, row in rules:
            if start <= day <= end and row["service_id"] is not None:
                is_scheduled = row.get(WEEKDAYS[day.weekday()]) == 1
                ids_by_type[1 if is_scheduled else row.get("exception_type")].add(
                    row["service_id"]
                )
        days[day] = ids_by_type[1] - ids_by_type[2]
        day += timedelta(1)
    return days


def overlay_days(days: dict, new_days: dict) -> dict:
    """Return `days` with all entries from the earliest new date onwards replaced by `new_days`."""
    cutoff = min(new_days, default=date.max)
    return {day: value for day, value in days.items() if day < cutoff} | new_days


def _difference(start: int | None, end: int | None) -> int | None:
    return None if start is None or end is None else end - start


class DatasetHistory:
    """In-memory timetable history of one dataset, merged one snapshot at a time.

    Each table is a list of `(attributes, first_seen)` pairs. A row's index is its surrogate key.
    """

    def __init__(self):
        self.tables = defaultdict(list)
        self.ids = defaultdict(dict)
        self.newest = defaultdict(dict)
        self.parents = {}
        self.days = {}
        self.outcomes = []
        self.rejections = []

    def offer(self, files: Files, published_at: datetime, source=None) -> None:
        files = defaultdict(list, files)
        errors = self._faults(files, published_at)
        self.outcomes.append((published_at, not errors))
        if errors:
            self.rejections.append((published_at, errors))
        else:
            self._published = published_at
            self._merge_dimensions(files)
            trips = self._merge_trips(files)
            self._merge_transfers(files["transfers"], trips)
            new_days = {}
            for day, services in services_by_day(files, published_at).items():
                active_trip_ids = [
                    id_ for row, id_ in trips if row["service_id"] in services
                ]
                new_days[day] = active_trip_ids, published_at, source
            self.days = overlay_days(self.days, new_days)

    def rows(self, slug: str, table: str) -> list[dict]:
        columns = [column.split()[0] for column in HISTORY_SCHEMAS[table].split(",")]
        if table == "trip_dates":
            columns.remove("snapshot_no")
            rows = [
                (day, ids, published_at)
                for day, (ids, published_at, _) in self.days.items()
            ]
        else:
            rows = [
                (
                    *([] if table == "transfers" else [id_]),
                    *(
                        list(value) if isinstance(value, tuple) else value
                        for value in values
                    ),
                    *([self.parents.get(id_)] if table == "stops" else []),
                    first_seen,
                )
                for id_, (values, first_seen) in enumerate(self.tables[table])
            ]
        return [dict(zip(columns, (slug, *row), strict=True)) for row in rows]

    def _faults(self, files: Files, published_at: datetime) -> list[str]:
        def distinct(file: str, *columns: str) -> set:
            return {row[column] for row in files[file] for column in columns} - {None}

        agencies = {self._agency_id(row) for row in files["agency"]}
        routes = distinct("routes", "route_id") | set(self.newest["routes"])
        stops = distinct("stops", "stop_id") | set(self.newest["stops"])
        dates = distinct("calendar", "start_date", "end_date") | distinct(
            "calendar_dates", "date"
        )
        times = distinct("stop_times", "arrival_time", "departure_time")
        stop_refs = distinct("stop_times", "stop_id") | distinct(
            "transfers", "from_stop_id", "to_stop_id"
        )
        dangling = [
            distinct("routes", "agency_id") - agencies,
            distinct("trips", "route_id") - routes,
        ]
        checks = {
            "missing_files": not all(files[name] for name in REQUIRED_FILES),
            "bad_times": None in map(seconds, times),
            "bad_dates": None in map(day_of, dates),
            "no_calendar": not _calendar_rules(files),
            "expired_calendar": _calendar_rules(files)
            and not services_by_day(files, published_at),
            "unknown_references": any([*dangling, stop_refs - stops]),
        }
        return [name for name, failed in checks.items() if failed]

    @staticmethod
    def _agency_id(row: dict) -> str:
        return "default" if row["agency_id"] is None else row["agency_id"]

    def _append(self, table: str, values: tuple) -> None:
        self.ids[table][values] = len(self.tables[table])
        if values[0] is not None:
            self.newest[table][values[0]] = len(self.tables[table])
        self.tables[table].append((values, self._published))

    def _id(self, table: str, *values) -> int:
        if values not in self.ids[table]:
            self._append(table, values)
        return self.ids[table][values]

    def _merge_dimensions(self, files: Files) -> None:
        for row in files["agency"]:
            self._id("agencies", self._agency_id(row), row["agency_name"])
        for row in files["routes"]:
            route = row | {"route_type": codes.ROUTE_TYPES.get(row["route_type"])}
            values = [route[field.name] for field in FILE_FIELDS["routes"]]
            self._id("routes", *values, self.newest["agencies"].get(row["agency_id"]))

        decoded = [
            row | {"location_type": codes.LOCATION_TYPES.get(row["location_type"] or 0)}
            for row in files["stops"]
        ]
        stops = dict.fromkeys(
            tuple(row[f.name] for f in FILE_FIELDS["stops"]) for row in decoded
        )
        batch, updated_ids = [
            stop for stop in stops if stop not in self.ids["stops"]
        ], set()
        for _ in ("changed", "children", "grandchildren"):
            for stop in batch:
                self._append("stops", stop)
            updated_ids |= {stop[0] for stop in batch} - {None}
            batch = [
                s
                for s in stops
                if s[-1] in updated_ids and s[0] not in updated_ids | {None}
            ]
        for id_, (stop, _) in enumerate(self.tables["stops"]):
            if stop[-1] in self.newest["stops"]:
                self.parents.setdefault(id_, self.newest["stops"][stop[-1]])

    def _schedule(self, calls: list[dict]) -> tuple:
        calls.sort(
            key=lambda call: (
                call["stop_sequence"] is not None,
                call["stop_sequence"] or 0,
            )
        )
        sequence_id = self._id(
            "sequences",
            tuple(self.newest["stops"].get(call["stop_id"]) for call in calls),
            tuple(codes.BOARDING_RULES.get(call["pickup_type"]) for call in calls),
            tuple(codes.BOARDING_RULES.get(call["drop_off_type"]) for call in calls),
        )
        arrivals = [seconds(call["arrival_time"]) for call in calls]
        departures = [seconds(call["departure_time"]) for call in calls]
        dwell_times = tuple(map(_difference, arrivals, departures))
        travel_times = tuple(map(_difference, departures, [*arrivals[1:], None]))
        return (
            arrivals[0],
            self._id("timings", sequence_id, dwell_times, travel_times),
            sequence_id,
        )

    def _merge_trips(self, files: Files) -> list[tuple[dict, int]]:
        calls = defaultdict(list)
        for row in files["stop_times"]:
            calls[row["trip_id"]].append(row)
        schedules = {
            trip: self._schedule(calls[trip]) for trip in sorted(calls.keys() - {None})
        }
        attributes = [
            (
                self.newest["routes"].get(row["route_id"]),
                *schedules.get(row["trip_id"], (None, None, None)),
                row["trip_headsign"],
                row["trip_short_name"],
                None if row["direction_id"] is None else row["direction_id"] != 0,
                (
                    codes.BIKE_RULES.get(row["bikes_allowed"] or 0)
                    if "bikes_allowed" in row
                    else None
                ),
            )
            for row in files["trips"]
        ]
        return list(
            zip(files["trips"], [self._id("trips", *values) for values in attributes])
        )

    def _merge_transfers(
        self, transfers: list[dict], trips: list[tuple[dict, int]]
    ) -> None:
        sorted_trips = sorted(trips, key=lambda pair: pair[1])
        trip_ids = {
            row["trip_id"]: id_
            for row, id_ in sorted_trips
            if row["trip_id"] is not None
        }
        for row in transfers:
            stops, routes, transfer_trips = (
                [ids.get(row[f"{side}_{kind}_id"]) for side in ("from", "to")]
                for kind, ids in [
                    ("stop", self.newest["stops"]),
                    ("route", self.newest["routes"]),
                    ("trip", trip_ids),
                ]
            )
            kind = codes.TRANSFER_TYPES.get(row["transfer_type"])
            self._id(
                "transfers",
                *stops,
                kind,
                *routes,
                *transfer_trips,
                row["min_transfer_time"],
            )


def build_histories(snapshots: Iterable[tuple]) -> dict[str, DatasetHistory]:
    """Build each dataset's history from `(slug, files, published_at[, source])` tuples in order."""
    histories = defaultdict(DatasetHistory)
    for slug, *snapshot in snapshots:
        histories[slug].offer(*snapshot)
    return histories


def table_rows(histories: dict[str, DatasetHistory], table: str) -> list[dict]:
    return [
        row for slug, history in histories.items() for row in history.rows(slug, table)
    ]


def load_snapshots(data_dir: str) -> list[tuple[str, Files, datetime]]:
    """Load snapshots from the `gtfs_` tables in `data_dir`, ordered by publication time."""
    snapshots = defaultdict(lambda: defaultdict(list))
    for name in FILE_FIELDS:
        for row in sorted(
            read_rows(data_dir, f"gtfs_{name}"), key=lambda row: row["line_no"]
        ):
            snapshots[row["snapshot_at"], row["slug"]][name].append(row)
    return [
        (slug, snapshots[timestamp, slug], timestamp)
        for timestamp, slug in sorted(snapshots)
    ]
