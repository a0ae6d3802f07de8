"""Generate a small, random test dataset with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted archives and responses. Values are
drawn from low-cardinality sets so that duplicates, ties and key collisions are common.
"""

import csv
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import builders
from tests.support.builders import Files, line_ref, stop_ref, utc
from transitloom.sources.gtfs import WEEKDAYS

SLUGS = ["town", "Town", "007", "7", "", "a/b=c", "été 100%", "x*[y]{z}"]
ARRIDS = [str(number) for number in range(14)]
STOP_IDS = [f"NET:{arrid}" for arrid in ARRIDS[:8]] + ["07", "7", " 7", "é"]
LINES = ["L0000001", "ring", "odd-ring", "fork", "diamond", "pieces"]

# Stop sequences for each line's journeys, as indexes into ARRIDS.
_STOP_SEQUENCES = {
    "L0000001": [[0, 2, 3, 4], [1, 5, 6]],
    "ring": [[0, 1, 2], [2, 3, 4], [4, 5, 0], [0, 1, 2, 3, 2]],
    "odd-ring": [[0, 1, 2], [2, 3, 4], [4, 0], [2, 8, 9]],
    "fork": [[0, 1, 2, 3, 4, 5], [6, 1, 2, 3, 7, 8], [0, 2, 4], [0, 1, 2, 3, 7, 9]],
    "diamond": [[0, 1, 2, 4, 5, 6], [0, 1, 3, 4, 5, 6], [5, 7]],
    "pieces": [[0, 1, 2], [5, 6], [8, 9, 10, 11, 12, 13], [7]],
}
_COORDINATES = [
    (45.0, 5.0),
    (45.002, 5.0),
    (-12.0, 179.9997),
    (-12.0, -179.9997),
    (89.9996, 0.0),
]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        snapshots = self.snapshots()
        return builders.write_data(
            folder,
            **builders.make_gtfs_tables(snapshots),
            feed_archives=self.catalog(self.snapshots()),
            stop_points=self.stop_points(),
            daily_calls=self.daily_calls(),
            live_responses=self.responses(),
        )

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases, share: float = 0.15):
        return (
            self.pick(*edge_cases or [None])
            if self.random.random() < share
            else default
        )

    def several(self, factory, min_count: int, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(min_count, max_count))]

    def stop(self, stop_id: str | None) -> dict:
        lat, lon = self.pick(*_COORDINATES)
        return {
            "stop_id": stop_id,
            "stop_name": self.pick(
                "Gare", "GARE", "Église", 'Parc "Nord",\r\nquai', None
            ),
            "stop_lat": self.mostly(
                lat - self.pick(0, 0.0003, 0.0008, 0.0015), None, 0.0, 91.0
            ),
            "stop_lon": self.mostly(lon, None, 0.0, 120.0),
            "location_type": self.pick(None, 0, 1, 4, 9),
            "parent_station": self.mostly(None, "gone", *STOP_IDS, share=0.5),
        }

    def route(self, route_id: str | None) -> dict:
        return {
            "route_id": route_id,
            "route_type": self.pick(3, 3, 0, 700, 99, None),
            "agency_id": self.pick("a", "default", None),
            "route_short_name": self.pick("1", None),
        }

    def trip(self) -> dict:
        return {
            "trip_id": self.mostly(str(self.random.randint(5, 14))),
            "route_id": self.mostly(f"NET:{self.pick(*LINES[:3])}"),
            "service_id": self.pick("week", "week", "extra", "unused", None),
            "trip_headsign": self.mostly("Centre"),
            "direction_id": self.mostly(0, 1, 2, None),
            "bikes_allowed": self.mostly(None, 0, 1, 7),
        }

    def stop_times(self, trip_id: str | None) -> list[dict]:
        time_s = self.pick(7, 8, 8, 9, 25, 101) * 3600
        stops = self.mostly(STOP_IDS[:4], self.random.sample(STOP_IDS, 5), share=0.6)
        records = []
        for index, stop_id in enumerate(stops):
            arrival_s, time_s = time_s, time_s + self.mostly(0, 30, -30)
            times = [
                f"{s // 3600}:{s // 60 % 60:02}:{s % 60:02}"
                for s in (arrival_s, time_s)
            ]
            time_s += self.mostly(120, 0, -240, 900)
            records.append(
                {
                    "trip_id": trip_id,
                    "stop_id": self.mostly(stop_id, share=0.05),
                    "arrival_time": self.mostly(times[0], share=0.05),
                    "departure_time": self.mostly(times[1], share=0.05),
                    "stop_sequence": self.mostly(index * 10, None, 10, share=0.05),
                    "pickup_type": self.mostly(0, 1, 8, None, share=0.1),
                    "drop_off_type": self.mostly(None, 1, 8, share=0.1),
                    "timepoint": self.pick(None, 0, 1, 2),
                }
            )
        return records + records[: self.mostly(0, 1)]

    def transfer(self) -> dict:
        return {
            "from_stop_id": self.mostly(self.pick(*STOP_IDS)),
            "to_stop_id": self.pick(*STOP_IDS),
            "transfer_type": self.pick(None, 0, 2, 3, 9),
            "from_route_id": self.mostly(None, "NET:ring", "gone"),
            "to_trip_id": self.mostly(None, "9", "gone"),
            "min_transfer_time": self.pick(None, -5, 60, 300),
        }

    def day(self) -> str:
        day = date(2025, 1, 20) + timedelta(self.random.randrange(90))
        return self.mostly("{}", " {} ").format(f"{day:%Y%m%d}")

    def calendars(self) -> Files:
        def make_period() -> dict:
            days = {
                weekday: self.mostly(1, 0, 2, None, share=0.3) for weekday in WEEKDAYS
            }
            date_range = {"start_date": self.mostly(self.day()), "end_date": self.day()}
            return (
                {"service_id": self.pick("week", "week", "extra", None)}
                | days
                | date_range
            )

        def make_exception() -> dict:
            kind = self.pick(1, 1, 2, 2, 3, None)
            service = self.pick("week", "extra", None)
            return {
                "service_id": service,
                "date": self.mostly(self.day()),
                "exception_type": kind,
            }

        spring = [builders.make_daily_service("week", "20250320", "20250405")][
            : self.pick(0, 1, 1)
        ]
        exceptions = self.several(make_exception, 0, 6)
        removals = [row | {"exception_type": 2} for row in exceptions[:1]]
        periods = spring + self.several(make_period, 0, 3)
        return {"calendar": periods, "calendar_dates": exceptions + removals}

    def timetable(self) -> Files:
        trip_ids = [*map(str, range(7, 16)), None]
        calls = [record for trip_id in trip_ids for record in self.stop_times(trip_id)]
        agencies = ["a", None, self.pick("a", "b")]
        return self.calendars() | {
            "agency": [
                {"agency_id": id_, "agency_name": self.pick("X", "Y")}
                for id_ in agencies
            ],
            "routes": [
                self.route(id_)
                for id_ in [None, *(f"NET:{code}" for code in LINES[:3])]
            ],
            "stops": [
                self.stop(id_) for id_ in [*STOP_IDS, None, self.pick(*STOP_IDS)]
            ],
            "trips": self.several(self.trip, 8, 14),
            "stop_times": self.random.sample(calls, len(calls)),
            "transfers": self.several(self.transfer, 0, 6),
        }

    def damaged(self, files: Files) -> Files:
        bad_time = files["stop_times"][0] | {
            "arrival_time": self.pick("8h00", "8:00:00\n", "8:0")
        }
        bad_date = {"service_id": "week", "date": self.pick("20250230", "2025-03-01")}
        corruption = self.pick(
            {self.pick(*files): []},
            {"stops": files["stops"][2:]},
            {"stops": files["stops"][1:]},
            {"routes": files["routes"][:-1]},
            {"agency": files["agency"][1:2]},
            {"stop_times": [*files["stop_times"], bad_time]},
            {"calendar_dates": [bad_date]},
        )
        return files | self.mostly({}, corruption, share=0.45)

    def snapshots(self) -> list[tuple[str, datetime, Files]]:
        snapshots = []
        for slug in SLUGS:
            files, published_at = self.timetable(), utc("2025-01-25T23:30:00")
            for _ in range(self.random.randint(1, 6)):
                published_at += timedelta(
                    days=self.pick(0, 7, 15), hours=self.pick(1, 24)
                )
                snapshots.append((slug, published_at, self.damaged(files)))
                regenerated = {
                    name: self.timetable()[name] for name in [self.pick(*files)]
                }
                stops = [
                    self.mostly(row, self.stop(row["stop_id"]))
                    for row in files["stops"]
                ]
                updated_files = (
                    files | self.calendars() | {"stops": stops} | regenerated
                )
                files = self.mostly(updated_files, files)
        return snapshots

    def archive(self, files: Files) -> bytes | None:
        folder = self.pick("", "export/")
        bom = self.pick("", "\ufeff")
        dialect = {
            "lineterminator": self.pick("\r\n", "\r\n\r\n"),
            "quoting": self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
            "without": self.mostly(
                (), ("bikes_allowed", "location_type"), ("date",), share=0.3
            ),
        }
        entries = {
            f"{folder}{name}.txt": bom + builders.to_csv_text(name, records, **dialect)
            for name, records in files.items()
            if records or self.pick(True, False)
        }
        ragged_csv = 'stop_lon,x,stop_id,x,stop_name,stop_lat\n 5. ,,"",1\n"4,5",a,b,c,d,1e1,f\n  \n'
        edge_case_entries = self.pick(
            {"old_stops.txt": ragged_csv} | entries,
            entries | {"old_stops.txt": ragged_csv},
            entries | {f"{folder}transfers.txt": self.pick(b"", b"caf\xe9")},
            {"readme.md": "nothing"},
        )
        content = builders.make_zip(self.mostly(entries, edge_case_entries, share=0.25))
        return self.mostly(content, None, b"", content[:200], share=0.1)

    def catalog(self, snapshots: list[tuple[str, datetime, Files]]) -> list[dict]:
        watermarks = [
            "2025-02-05 00:00:00",
            "2025-02-05T01:00:00.5+02:00",
            "soon",
            "2025-06-01",
        ]
        ids = self.random.sample(range(1000), len(snapshots))
        return [
            builders.make_resource(
                resource_id,
                published_at.replace(hour=0),
                self.archive(files),
                slug=slug,
                dataset_type=self.mostly("public-transit", "bikes", None, share=0.1),
                dataset_updated=self.mostly(
                    utc("2025-05-01T00:00"), None, published_at
                ),
                last_update=self.mostly(None, *watermarks, share=0.4),
                payload_format=self.mostly("GTFS", "gtfs", None, share=0.1),
            )
            for resource_id, (slug, published_at, files) in zip(ids, snapshots)
        ]

    def stop_points(self) -> list[dict]:
        names = [
            "Quelvarre - Écluse",
            "PONT-ZÉPHRANE",
            "Été",
            "b",
            "B ",
            "Z",
            "a",
            "😀",
            "ﬁn",
        ]
        names += ["Gare", "Port", "GARE", None]
        tracked_lines = [line_ref(code) for code in LINES[:4]]
        return [
            {
                "arrid": arrid,
                "arrname": name,
                "zdaid": ("7", "07", "7", None)[int(arrid) % 4],
                "zdaname": self.pick("Nord", "nord", "Sud", None),
                "perimeter_lines": self.mostly(
                    [*tracked_lines, tracked_lines[0], None], [], None
                ),
            }
            for arrid, name in zip(ARRIDS, names)
        ]

    def journey_calls(self, day: date, line: str, journey_ref: str) -> list[dict]:
        stop_sequence = self.pick(*_STOP_SEQUENCES[line])[:: self.pick(1, -1)]
        aimed = utc(f"{day}T00:00") + timedelta(
            minutes=self.pick(118, 178, 360, 420, 420, 1376)
        )
        calls = []
        for stop_index in stop_sequence:
            aimed += timedelta(seconds=120)
            arrival = aimed + timedelta(seconds=self.pick(0, 0, 20.5, 60, 300, -150.25))
            departure = arrival + timedelta(seconds=self.pick(0, 30, -3.5))
            call = {
                "file_date": self.mostly(day, day + timedelta(1), share=0.03),
                "line_ref": line_ref(line),
                "journey_ref": journey_ref,
                "stop_ref": stop_ref(ARRIDS[stop_index]),
                "longtrain": self.pick(True, False, None),
                "dep_status": self.mostly("onTime", "cancelled", None),
                "arr_status": self.mostly(None, "cancelled", "Cancelled"),
                "exp_arr_time": self.mostly(arrival),
                "exp_dep_time": self.mostly(departure),
                "aim_arr_time": self.mostly(aimed),
                "aim_dep_time": self.mostly(aimed, share=0.05),
            }
            calls += [call, call | {"longtrain": self.pick(True, None)}][
                : self.mostly(1, 2)
            ]
        return calls

    def daily_calls(self) -> list[dict]:
        calls = [
            call
            for offset in range(4)
            for line in LINES
            for journey_no in range(self.pick(0, 3, 9) if offset < 2 else 9)
            for call in self.journey_calls(
                date(2025, 3, 28 + offset), line, f"j{journey_no}"
            )
        ]
        return calls + [call | {"line_ref": "other form"} for call in calls[:5]]

    def time_text(self, polled_at: datetime) -> str | None:
        offset = timedelta(minutes=self.pick(-40, -5, 0, 0.01, 30, 95))
        timestamp = polled_at.replace(minute=0, tzinfo=None) + offset
        local = f"{(timestamp + timedelta(hours=2)).isoformat()}+02:00"
        invalid = ["", "inconnu", f"{timestamp:%Y-%m-%d}", "2025-02-30T10:00:00Z", None]
        return self.mostly(
            self.pick(f"{timestamp.isoformat()}Z", local, str(timestamp)), *invalid
        )

    def call_fields(self, polled_at: datetime) -> dict:
        times = {
            f"{kind}{event}Time": self.time_text(polled_at)
            for kind in ("Expected", "Aimed")
            for event in ("Arrival", "Departure")
        }
        return times | {"DepartureStatus": self.pick("onTime", "", None)}

    def journey_fields(self) -> dict:
        return {
            "DestinationName": self.pick(
                [{"value": "Port"}, {"value": "Gare"}], [], [None], None
            ),
            "VehicleFeatureRef": self.pick(["longTrain"], ["x", "longTrain"], [], None),
        }

    def estimated_body(self, polled_at: datetime) -> dict:
        def make_call() -> dict:
            arrid = self.mostly(self.pick(*ARRIDS[:3]))
            return builders.make_estimated_call(arrid, **self.call_fields(polled_at))

        def make_journey() -> dict | None:
            line = self.pick(*LINES[2:5])
            ref = self.pick("j0", "j1", "j1", None)
            calls = self.mostly(self.several(make_call, 0, 4))
            return self.mostly(
                builders.make_estimated_journey(line, ref, calls)
                | self.journey_fields()
            )

        frames = self.several(lambda: self.several(make_journey, 0, 6), 0, 2)
        return builders.estimated_timetable(*frames)

    def monitoring_body(self, polled_at: datetime) -> dict:
        def make_journey() -> dict | None:
            call = self.call_fields(polled_at) | {"Order": self.pick(1, None)}
            visit = {"MonitoredCall": self.mostly(call, {}, None)}
            return self.mostly(self.journey_fields() | visit)

        journeys = self.several(make_journey, 0, 4)
        return builders.stop_monitoring(self.mostly(journeys + journeys[:1]))

    def reports_body(self, polled_at: datetime) -> dict:
        def make_section() -> dict | None:
            stops = [
                {"id": "s", "name": name}
                for name in ("ÉTÉ", "z", "b", "pont-zéphrane", None)
            ]
            return self.mostly(
                {"from": self.pick(*stops), "to": self.mostly(self.pick(*stops))}
            )

        def make_period() -> dict:
            begin = self.pick(
                "20250328T080000", "20250330T023000", "20250331T080200", "soon", None
            )
            return {
                "begin": begin,
                "end": self.pick("20250402T000000", "20250331T090000"),
            }

        def make_impacted_object() -> dict:
            keys = ["impacted_section", "impacted_rail_section"]
            line = {"pt_object": {"id": f"line:NET:{self.pick(*LINES[2:4])}"}}
            return line | {
                key: make_section() for key in self.random.sample(keys, self.pick(1, 2))
            }

        def make_message() -> dict:
            channel = self.mostly({"name": self.pick("titre", "moteur", "sms")})
            return {"text": self.pick("Travaux", "travaux", None), "channel": channel}

        def make_disruption() -> dict:
            return {
                "disruption_id": self.mostly(self.pick("d1", "d2", "d3")),
                "status": self.mostly("active", "Active", "past", None),
                "category": self.mostly("Incidents", "Communication", None),
                "tags": self.mostly(
                    ["Travaux"], ["x", "Ascenseur"], [None], [], None, share=0.3
                ),
                "severity": self.mostly(
                    {"name": "bloquante", "priority": self.pick(0, 30, None)}
                ),
                "messages": self.mostly(self.several(make_message, 0, 3)),
                "application_periods": self.mostly(self.several(make_period, 0, 3)),
                "impacted_objects": self.mostly(
                    self.several(make_impacted_object, 0, 4)
                ),
            }

        return {"disruptions": self.mostly(self.several(make_disruption, 0, 4))}

    def responses(self) -> list[dict]:
        body_factories = {
            "estimated-timetable": self.estimated_body,
            "stop-monitoring": self.monitoring_body,
            "line-reports": self.reports_body,
        }
        rows = []
        for response_id in range(0, 480, 2):
            endpoint = self.pick(*body_factories)
            start = utc(
                self.mostly("2025-03-31T19:00", "2025-03-30T00:00", "2025-03-31T05:00")
            )
            polled_at = start + timedelta(minutes=30 * self.random.randrange(18))
            body = json.dumps(body_factories[endpoint](polled_at))
            malformed = [
                None,
                "",
                "null",
                f"[{body}]",
                body[:-1],
                body + "x",
                body + body,
                "{}",
            ]
            row = builders.response(
                response_id,
                endpoint,
                polled_at,
                self.mostly(body, f" {body}\n", *malformed),
                line_code=self.mostly(self.pick(*LINES[2:4]), "pieces", None),
                stop_ref=stop_ref(self.pick(*ARRIDS)),
                http_status=self.mostly(200, 304, 400, 503),
            )
            rows += [row, row | {"response_id": response_id + 101}][: self.mostly(1, 2)]
        return rows
