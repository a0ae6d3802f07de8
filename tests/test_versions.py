"""Tests for resolving a publisher's ID to its version as of a snapshot."""

import pytest

from tests.support.compare import collect_sorted_values
from transitloom.operators.timetable.versions import (
    STORED_SENTINEL,
    build_id_periods,
    resolve_history_ids,
)

# Snapshot numbers at which each ID gets a new version. Version counts cover power-of-two boundaries.
CHANGES = {
    f"changed {n} times": list(range(3, 3 + 2 * n, 2))
    for n in (1, 2, 3, 4, 7, 8, 9, 64)
}
CHANGES |= {
    "stored": [STORED_SENTINEL, STORED_SENTINEL, 9],
    "twice in a snapshot": [4, 4, 6, 6, 6],
}


@pytest.fixture(scope="module")
def periods(spark):
    rows = [
        ("a", name, *version)
        for name in CHANGES
        for version in enumerate(CHANGES[name])
    ]
    rows += [("a", None, 0, 1), ("b", "elsewhere", 0, 1)]
    schema = "slug string, original string, id bigint, snapshot_no bigint"
    return build_id_periods(spark.createDataFrame(rows, schema), "original", "id")


def test_periods_have_one_row_per_original_id(periods):
    assert periods.filter("slug = 'a'").count() == len(CHANGES)


@pytest.mark.parametrize("look_ahead", [False, True])
def test_version_lookup_matches_linear_scan(spark, periods, look_ahead):
    def linear_scan(name: str | None, snapshot_no: int) -> int | None:
        snapshots = CHANGES.get(name, [])
        as_of = max([snapshot_no, *snapshots[:1]]) if look_ahead else snapshot_no
        return max(
            (
                version
                for version, valid_from in enumerate(snapshots)
                if valid_from <= as_of
            ),
            default=None,
        )

    lookups = [
        (name, n)
        for name in [*CHANGES, "elsewhere", None]
        for n in [STORED_SENTINEL, *range(135)]
    ]
    schema = "slug string, id string, name string, snapshot_no bigint"
    df = spark.createDataFrame([("a", name, name, n) for name, n in lookups], schema)
    actual = collect_sorted_values(
        resolve_history_ids(df, "id", periods, look_ahead), "name", "snapshot_no", "id"
    )
    assert len(actual) == len(lookups)
    assert set(actual) == {(name, n, linear_scan(name, n)) for name, n in lookups}


def test_build_id_periods_shuffles_once(spark, capsys):
    columns = [
        "string(id % 2) slug",
        "string(id % 5) original",
        "id",
        "id % 3 snapshot_no",
    ]
    build_id_periods(spark.range(20).selectExpr(*columns), "original", "id").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
