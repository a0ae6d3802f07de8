"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from transitloom.operators.lines.analysis import LineAnalysis
from transitloom.operators.live.calls import flatten_estimated_calls
from transitloom.operators.timetable.patterns import build_trip_profiles
from transitloom.operators.timetable.snapshots import list_snapshots
from transitloom.operators.timetable.versions import find_new_versions
from transitloom.plans.index import queries
from transitloom.sources.tables import create_empty_table, read_feed, read_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_trip_profiles_shuffle_stop_times_once(spark, sample_dir, plan_of):
    plan = plan_of(build_trip_profiles(read_feed(spark, sample_dir).stop_times))
    assert count_operators(plan, "Exchange") == 1
    assert "timepoint" not in plan


@pytest.mark.parametrize(
    "name", ["stop_time_features", "service_days", "observed_journeys"]
)
def test_query_uses_single_shuffle(spark, sample_dir, plan_of, name):
    assert count_operators(plan_of(queries()[name](spark, sample_dir)), "Exchange") == 1


def test_initial_merge_has_no_join(spark, sample_dir, plan_of):
    stored = create_empty_table(spark, "slug string, agency_name string")
    new_versions = find_new_versions(
        read_feed(spark, sample_dir).agency, stored, ["agency_name"], "line_no"
    )
    assert "Join" not in plan_of(new_versions)


def test_filters_do_not_repeat_json_or_timestamp_parsing(spark, sample_dir, plan_of):
    inputs = read_tables(spark, sample_dir, "live_responses", "stop_points")
    plan = plan_of(flatten_estimated_calls(*inputs).filter("is_past"))
    assert plan.count("parseJson(") == 1
    assert not re.search("^Condition .*RLIKE", plan, re.MULTILINE)
    assert "EqualTo(endpoint,estimated-timetable)" in plan


def test_incremental_merge_pushes_down_snapshot_lower_bound(spark, sample_dir, plan_of):
    feed = read_feed(spark, sample_dir)
    new_snapshots = list_snapshots(feed).filter("snapshot_at >= '2025-03-02'")
    plan = plan_of(feed.only_recent(new_snapshots).stop_times)
    assert re.search(
        r"stop_times.*\nPushedFilters.*GreaterThanOrEqual\(snapshot_at,2025-03", plan
    )


def test_line_analysis_reuses_materialized_ordered_calls(spark, sample_dir, plan_of):
    analysis = LineAnalysis(
        *read_tables(spark, sample_dir, "daily_calls", "stop_points")
    )
    assert "daily_calls" not in plan_of(analysis.calls) + plan_of(analysis.edges)
