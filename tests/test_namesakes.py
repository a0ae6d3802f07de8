"""Tests that nearby stops with similar names are matched without redundant name comparisons."""

from unittest import mock

from transitloom.operators.stops import conflation


def test_name_matching_limits_replication_and_finds_pairs_across_cell_boundaries(spark):
    # Pairs of stops 167 metres apart, spread over more than 1,000 kilometres.
    sites = spark.range(2000).selectExpr(
        "string(id) site",
        "concat(if(id % 2 = 0, 'marketplace', 'marketplaze'), id DIV 2) name_key",
        "40D + id DIV 2 * 0.013D + id % 2 * 0.0015D stop_lat",
        "5D + id DIV 2 * 0.007D stop_lon",
    )
    with mock.patch.object(
        conflation, "_similar_names", wraps=conflation._similar_names
    ) as spy:
        assert conflation._similar_name_pairs(sites, 200.0).count() == 1000
    assert sum(names.count() for names in spy.call_args.args) < 1.5 * 2000
