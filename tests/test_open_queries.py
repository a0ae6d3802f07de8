"""Invariant and accuracy tests for estimates, ML models and other queries with no unique result."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import mean
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from tests.support import graph_model
from tests.support.builders import (
    stop,
    make_stop_times,
    make_gtfs_tables,
    utc,
    write_data,
)
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql_file,
    collect_sorted_values,
)
from transitloom.operators.punctuality.calls import calls_by_service_date
from transitloom.operators.punctuality.forecast import forecast_last_day
from transitloom.operators.timetable.networks import estimate_edge_betweenness
from transitloom.operators.timetable.profiles import cluster_service_profiles
from transitloom.plans.service.queries import approx_network_betweenness
from transitloom.sources.tables import read_table

EDGE_KEYS = ["slug", "node_a", "node_b"]


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_quantile(
    estimate: float, values: list, quantile: float, rank_error: float
) -> None:
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )


def test_station_order_is_topological_and_keeps_chains_contiguous(results, data_dir):
    orders = group_rows(
        results("line_station_order", data_dir), "file_date", "line_ref"
    )
    forward = [
        row
        for row in run_sql_file("central_paths", data_dir)
        if row["side"] == "forward"
    ]
    paths = group_rows(forward, "file_date", "line_ref")
    assert orders.keys() == paths.keys()
    for graph_key, rows in orders.items():
        position = {row["station"]: row["station_no"] for row in rows}
        edges = {edge for row in paths[graph_key] for edge in pairwise(row["path"])}
        out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
        assert position.keys() == out_degree.keys() | in_degree.keys()
        assert sorted(position.values()) == list(range(len(rows)))
        for src, dst in edges:
            assert position[src] < position[dst]
            assert (
                position[dst] == position[src] + 1
                or out_degree[src] > 1
                or in_degree[dst] > 1
            )


def test_delay_quantiles(results, data_dir):
    delays = defaultdict(list)
    for call in run_sql_file("calls_by_service_date", data_dir):
        if not call["cancelled"] and call["delay_s"] is not None:
            line = call["line_ref"]
            hour = call["call_time"].astimezone(ZoneInfo("Europe/Paris")).hour
            levels = [
                ("line_hour", line, hour),
                ("line", line, -1),
                ("hour", "*", hour),
            ]
            for group in [*levels, ("all", "*", -1)]:
                delays[group].append(call["delay_s"])
    groups = group_rows(
        results("approx_delay_quantiles", data_dir), "level", "line_ref", "local_hour"
    )
    assert groups.keys() == delays.keys()
    for group, [row] in groups.items():
        assert row["calls"] == len(delays[group])
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}_s"], delays[group], percentile / 100, 0.005
            )


def test_segment_medians(results, data_dir):
    runs = group_rows(run_sql_file("station_runs", data_dir), "line_ref", "src", "dst")
    segments = group_rows(
        results("approx_segment_medians", data_dir), "line_ref", "src", "dst"
    )
    assert segments.keys() == runs.keys()
    for segment, [row] in segments.items():
        durations = [run["run_s"] for run in runs[segment]]
        assert row["observations"] == len(durations)
        assert row["days"] == len({run["file_date"] for run in runs[segment]})
        assert_quantile(row["median_s"], durations, 0.5, 0.01)
        assert_quantile(row["p90_s"], durations, 0.9, 0.01)


def test_distinct_pattern_estimates(results, data_dir):
    calls = sorted(
        run_sql_file("stop_time_features", data_dir), key=lambda call: call["call_no"]
    )
    patterns = defaultdict(list)
    for (slug, _, _), trip in group_rows(
        calls, "slug", "snapshot_at", "trip_id"
    ).items():
        for group in (("dataset", slug), ("all", "*")):
            patterns[group].append(tuple((slug, call["stop_id"]) for call in trip))
    estimates = group_rows(
        results("approx_distinct_patterns", data_dir), "level", "slug"
    )
    assert estimates.keys() == patterns.keys()
    for group, [row] in estimates.items():
        trips = patterns[group]
        stops = {stop for trip in trips for stop in trip if stop[1] is not None}
        assert (row["trips"], row["calls"]) == (len(trips), sum(map(len, trips)))
        assert row["distinct_stops"] == pytest.approx(len(stops), rel=0.05)
        assert row["distinct_patterns"] == pytest.approx(len(set(trips)), rel=0.05)


def test_betweenness_of_small_networks_is_exact(results, data_dir):
    expected = []
    for (slug,), steps in group_rows(
        run_sql_file("network_steps", data_dir), "slug"
    ).items():
        edges = [(step["node"], step["next_node"] or step["node"]) for step in steps]
        adjacency = graph_model.build_adjacency(edges)
        loads, num_nodes = graph_model.edge_loads(adjacency, adjacency), len(adjacency)
        expected += [
            {"slug": slug, "node_a": a, "node_b": b, "nodes": num_nodes}
            | {"betweenness": 2 * load / num_nodes / (num_nodes - 1)}
            for (a, b), load in loads.items()
            if a < b
        ]
    assert_same_rows(results("approx_network_betweenness", data_dir), expected)


def test_sampled_betweenness_of_a_large_tree(spark):
    num_nodes = 12_000
    edges = [
        ("tree", f"{(node - 1) // 3:05}", f"{node:05}") for node in range(1, num_nodes)
    ]
    subtree_sizes = [1] * num_nodes
    for node in range(num_nodes - 1, 0, -1):
        subtree_sizes[(node - 1) // 3] += subtree_sizes[node]
    tree = spark.createDataFrame(edges, ["slug", "src", "dst"])
    estimates = collect_rows(estimate_edge_betweenness(tree))
    assert len(estimates) == len(edges)
    for row in estimates:
        subtree_size = subtree_sizes[int(row["node_b"])]
        expected = (
            2 * subtree_size * (num_nodes - subtree_size) / num_nodes / (num_nodes - 1)
        )
        assert row["betweenness"] == pytest.approx(expected, abs=0.03)


def test_sampled_betweenness_error_bounds_on_chain_grid_and_disconnected_graphs(
    spark, tmp_path
):
    grid = np.arange(48 * 48).reshape(48, 48)
    networks = {
        "chain": [range(2000)],
        "grid": [*grid, *grid.T],
        "pieces": np.split(np.arange(3000), [900, *range(1500, 3000, 5)]),
    }
    snapshots = []
    for slug, trips in networks.items():
        sequences = [[(str(node), None) for node in trip] for trip in trips]
        calls = [
            call
            for n, sequence in enumerate(sequences)
            for call in make_stop_times(str(n), *sequence)
        ]
        snapshots.append((slug, utc("2025-01-01"), {"stop_times": calls}))
    data_dir = write_data(tmp_path, **make_gtfs_tables(snapshots))

    exact, sampled = (
        collect_sorted_values(
            approx_network_betweenness(spark, data_dir, **options),
            *EDGE_KEYS,
            "betweenness",
        )
        for options in ({"error": 0}, {})
    )
    assert ("chain", "1000", "999", pytest.approx(1000 / 1999)) in exact
    for slug in networks:
        errors = np.array(
            [abs(a[-1] - b[-1]) for a, b in zip(exact, sampled) if a[0] == slug]
        )
        assert 1e-9 < errors.max() <= 0.1 and np.mean(errors <= 0.03) >= 0.99


def test_clustering_raises_instead_of_returning_empty_clusters(spark):
    shares = spark.range(9).select(array(col("id") / 9).alias("hour_shares"))
    with pytest.raises(RuntimeError, match="all 6 clusters"):
        cluster_service_profiles(shares, attempts=0)


def test_delay_forecast_beats_naive_baseline_on_held_out_day(results, sample_dir):
    forecasts = results("learn_next_stop_delay", sample_dir)
    legs = group_rows(run_sql_file("journey_legs", sample_dir), "service_date")
    held_out = legs[max(legs)]
    assert_same_rows(
        [{name: row[name] for name in held_out[0]} for row in forecasts], held_out
    )

    def mean_absolute_error(column: str) -> float:
        return mean(abs(row[column] - row["actual_delay_s"]) for row in forecasts)

    assert mean_absolute_error("predicted_delay_s") < 0.8 * mean_absolute_error(
        "current_delay_s"
    )


def test_delay_forecast_falls_back_to_current_delay_without_training_data(
    spark, sample_dir
):
    calls = calls_by_service_date(read_table(spark, sample_dir, "daily_calls"))
    forecasts = forecast_last_day(calls.filter(col("service_date") == "2025-03-29"))
    pairs = collect_sorted_values(forecasts, "predicted_delay_s", "current_delay_s")
    assert pairs and all(predicted == current for predicted, current in pairs)


def test_service_profiles_form_tight_clusters(results, data_dir):
    calls = run_sql_file("stop_time_features", data_dir)
    latest_snapshots = dict(
        sorted((call["slug"], call["snapshot_at"]) for call in calls)
    )
    departure_hours = defaultdict(list)
    for call in calls:
        has_stop_and_departure = None not in (call["stop_id"], call["departure_s"])
        if (
            has_stop_and_departure
            and call["snapshot_at"] == latest_snapshots[call["slug"]]
        ):
            departure_hours[call["slug"], call["stop_id"]].append(
                call["departure_s"] // 3600 % 24
            )

    stops = results("learn_stop_service_profiles", data_dir)
    assert len(stops) == len(departure_hours)
    for row in stops:
        counts = np.bincount(departure_hours[row["slug"], row["stop_id"]], minlength=24)
        assert row["calls"] == counts.sum()
        assert np.allclose(row["hour_shares"], counts / counts.sum())

    shares, clusters = (
        np.array([row[k] for row in stops]) for k in ("hour_shares", "cluster_id")
    )
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    nearest = np.linalg.norm(shares[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.95


def test_conflation_precision_and_recall(results, tmp_path):
    """Match synthetic stations 90 m apart across three feeds with varied names and coordinates."""
    rng = random.Random(5)
    names = [
        f"Saint-{''.join(rng.sample('bcdfgklmnprstvaeiou', 7))} Église"
        for _ in range(150)
    ]
    name_formatters = {
        "plain": str,
        "loud": lambda name: name.replace("Saint-", "St ").replace("É", "E").upper(),
        "sloppy": lambda name: f"{name[:8]}{name[9:]} (provisoire)",
    }
    snapshots = []
    for slug, format_name in name_formatters.items():
        stops = []
        for station_no, name in enumerate(names):
            lat = 45 + station_no // 12 * 0.0008
            lon = 5 + station_no % 12 * 0.0011
            position = {"stop_lat": lat + rng.uniform(0, 0.0005), "stop_lon": lon}
            stops.append(stop(f"{station_no}", format_name(name), **position))
            stops.append(
                stop(f"{station_no} quay", "Quai", f"{station_no}", stop_lat=None)
            )
        stops.append(stop("-1", format_name(names[0]), stop_lat=48.0))
        renamed = [stops[0] | {"stop_name": "Another name"}, *stops[1:]]
        snapshots += [(slug, utc("2025-01-01"), {"stops": stops})]
        snapshots += [(slug, utc("2025-02-01"), {"stops": renamed})]
    versions = results(
        "conflate_stations", write_data(tmp_path, **make_gtfs_tables(snapshots))
    )

    def find_matching_pairs(key_fn) -> set:
        numbered = [
            {"key": key_fn(row), "no": index} for index, row in enumerate(versions)
        ]
        groups = group_rows(numbered, "key").values()
        return {
            pair
            for group in groups
            for pair in combinations([row["no"] for row in group], 2)
        }

    predicted_pairs = find_matching_pairs(lambda row: row["station_id"])
    true_pairs = find_matching_pairs(lambda row: row["original_stop_id"].split()[0])
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) > 0.99
    assert len(predicted_pairs & true_pairs) / len(true_pairs) > 0.97


def test_conflation_keeps_every_stop_version(results, data_dir):
    versions = results("conflate_stations", data_dir)
    expected = group_rows(run_sql_file("merge_stops", data_dir), "slug", "stop_id")
    assert sorted((row["slug"], row["stop_id"]) for row in versions) == sorted(expected)
    for members in group_rows(versions, "station_id").values():
        assert {row["station_stops"] for row in members} == {len(members)}
        assert members[0]["station_datasets"] == len({row["slug"] for row in members})
