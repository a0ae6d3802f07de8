"""Edge-case tests for column expressions."""

import struct
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support.builders import utc
from tests.support.compare import collect_rows
from transitloom.functions import clock, codes, numbers
from transitloom.functions.names import name_key
from transitloom.network import Network

PARIS = "Europe/Paris"


@pytest.fixture
def check(spark):
    def assert_maps(function, input_type: str, expected: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"given {input_type}"
        )
        rows = collect_rows(input_df.withColumn("result", function(col("given"))))
        assert {row["given"]: row["result"] for row in rows} == expected

    return assert_maps


def test_clock_seconds(check):
    valid = {"25:10:00": 90600, "0:00:00": 0, "8:5:3": 29103, "999:999:999": 3657339}
    invalid = [
        None,
        "",
        "8:00",
        " 8:00:00",
        "8:00:00\n",
        "-1:00:00",
        "1000:00:00",
        "٨:00:00",
        "8::0",
    ]
    check(
        clock.clock_seconds,
        "string",
        valid | {"00:99:99": 6039} | dict.fromkeys(invalid),
    )


def test_clock_text(check):
    expected = {0: "00:00:00", 90605: "25:10:05", 363661: "101:01:01", None: None}
    check(clock.clock_text, "int", expected)


def test_parse_compact_date(check):
    valid = dict.fromkeys(["20240229", " 20240229\t"], date(2024, 2, 29))
    invalid = ["20250229", "2025-03-01", "2025031", "202503011", "00000101", "", None]
    check(clock.parse_compact_date, "string", valid | dict.fromkeys(invalid))


def test_parse_instant_defaults_to_utc(check):
    valid = [
        "2025-03-30T01:30:00Z",
        "2025-03-30 01:30:00",
        "2025-03-30T03:30:00.000+02:00",
    ]
    invalid = [
        "2025-03-30",
        "2025-03-30T01:30",
        "2025-02-30T00:00:00Z",
        "inconnu",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, utc("2025-03-30T01:30")) | dict.fromkeys(invalid)
    check(clock.parse_instant, "string", expected)


def test_dst_gaps_and_overlaps_use_pre_transition_offset(check):
    expected = {
        "20250330T023000": utc("2025-03-30T01:30"),
        "20251026T023000": utc("2025-10-26T00:30"),
        "20250330T120000": utc("2025-03-30T10:00"),
        "20250330T250000": None,
        "20250330": None,
    }
    check(lambda text: clock.parse_local_timestamp(text, PARIS), "string", expected)


def test_operating_day_uses_local_wall_clock_time(check):
    expected = {
        utc("2025-03-29T02:59:59"): date(2025, 3, 28),
        utc("2025-03-29T03:00:00"): date(2025, 3, 29),
        utc("2025-03-30T01:59:59"): date(2025, 3, 29),
        utc("2025-03-30T02:00:00"): date(2025, 3, 30),
    }
    check(lambda instant: clock.local_date(instant, PARIS, 4), "timestamp", expected)


def test_service_day_starts_twelve_hours_before_noon(check):
    expected = {
        date(2025, 3, 29): utc("2025-03-28T23:00"),
        date(2025, 3, 30): utc("2025-03-29T22:00"),
    }
    check(lambda day: clock.service_day_start(day, PARIS), "date", expected)


def test_numeric_parsing_and_floor_division(check):
    invalid_ints = dict.fromkeys(["1.0", "1e3", "2147483648", " ", "", None])
    check(numbers.parse_int, "string", {" 07 ": 7, "-3": -3} | invalid_ints)
    invalid_doubles = dict.fromkeys(["4,5", "NaN", "inf", "1d", "0x1p3", ".", ""])
    check(
        numbers.parse_double,
        "string",
        {" 4.5": 4.5, "-.5": -0.5, "1e-05": 1e-5} | invalid_doubles,
    )
    check(lambda value: numbers.floor_div(value, 2), "long", {-3: -2, 3: 1, -4: -2})


def test_label_distinguishes_null_from_unknown_code(check):
    expected = {None: "stop", 1: "station", 9: None}
    check(
        lambda code: codes.label(code, codes.LOCATION_TYPES, if_null=0), "int", expected
    )


def test_name_keys(check):
    variants = dict.fromkeys(
        ["Église St-Œuf", "SAINT OEUF (l'eglise)"], "eglise oeuf saint"
    )
    check(
        name_key,
        "string",
        variants | {"École 2 bis": "2 ecole", " - ": None, None: None},
    )


def test_network_ids(check):
    network = Network(live_prefix="A.B", timetable_prefix="T")
    check(network.route_id, "string", {"A.B:Line::x:y:": "T:x:y", "AxB:Line::x:": None})
    check(network.stop_ref, "string", {"07": "A.B:StopPoint:Q:07:", None: None})
