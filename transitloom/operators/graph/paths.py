"""Join-based shortest paths for graphs too large for a single task.

A path summary (the `way` column) describes a set of paths between two nodes: the minimum `hops`,
the `path_count` and lexicographically smallest `path` among the minimum-hop paths, and the minimum
`distance` over all paths. Summaries can be concatenated and merged, so they propagate through a
contraction as in Gaussian elimination: forward from the sources to the core, across the core, and
then backward to every removed node.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, least, lit, struct, when

from transitloom.execution import materialize
from transitloom.operators.graph.contraction import Contraction, contract
from transitloom.operators.graph.frontier import StepResults, join_outgoing_edges

_MEASURES = ("hops", "distance")


def _path_struct(
    hops: Column, path_count: Column, path: Column, distance: Column
) -> Column:
    # Cap the count just above the bigint range, so an overflow becomes null in the final cast.
    return struct(hops, least(path_count, lit(Decimal(2**63))), path, distance).cast(
        "struct<hops: int, path_count: decimal(19), path: array<string>, distance: double>"
    )


def _concat_paths(first: Column, second: Column) -> Column:
    return _path_struct(
        first["hops"] + second["hops"],
        first["path_count"] * second["path_count"],
        concat(first["path"], second["path"]),
        first["distance"] + second["distance"],
    )


def _merge_paths(
    rows: DataFrame, group_cols: Sequence[str], *summary_cols: str
) -> DataFrame:
    """Merge path summaries into one row per group. A row's `summary_cols` must have equal hops."""

    def merge_equal_hops(summary: Column) -> Column:
        minimums = {name: F.min(summary[name]) for name in ("hops", "path", "distance")}
        return _path_struct(path_count=F.sum(summary["path_count"]), **minimums)

    def select_shortest(summary: Column) -> Column:
        return F.min(summary).withField("distance", F.min(summary["distance"]))

    return (
        rows.groupBy(*group_cols, f"{summary_cols[0]}.hops")
        .agg(*(merge_equal_hops(col(name)).alias(name) for name in summary_cols))
        .groupBy(*group_cols)
        .agg(*(select_shortest(col(name)).alias(name) for name in summary_cols))
    )


def contract_with_paths(
    edges: DataFrame, keys: Sequence[str], with_path: bool
) -> Contraction:
    """Contract the graphs, tracking forward (`there`) and reverse (`back`) summaries per edge."""
    edge_keys = [*keys, "src", "dst"]
    weight = col("weight") if "weight" in edges.columns else lit(0)
    single_hop = _path_struct(
        lit(1), lit(1), array("dst") if with_path else array(), weight
    )
    forward_edges = edges.select(*edge_keys, single_hop.alias("there"))

    def build_shortcut(start: Column, end: Column) -> list[Column]:
        return [
            _concat_paths(start["back"], end["there"]).alias("there"),
            _concat_paths(end["back"], start["there"]).alias("back"),
        ]

    two_way_edges = forward_edges.join(
        forward_edges.toDF(*keys, "dst", "src", "back"), edge_keys
    )
    return contract(
        two_way_edges,
        keys,
        build_shortcut,
        lambda rows: _merge_paths(rows, edge_keys, "there", "back"),
    )


def _extend_paths(
    rows: DataFrame, keys: Sequence[str], edge_summary_col: str, to: str
) -> DataFrame:
    summary = _concat_paths(col("way"), col(edge_summary_col))
    return rows.select(*keys, "source", col(to).alias("node"), summary.alias("way"))


def _search_core(start: DataFrame, core: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute path summaries to all core nodes, expanding the frontier by one edge per step.

    Each step stores its new, non-dominated summaries along with the best hops and distance so far
    for the nodes they can still reach, so the next step needs no earlier results.
    """
    if core.isEmpty():
        return start
    state_keys = [*keys, "source", "node"]
    summary = col("way")
    max_edge_aggs = [
        F.max(f"there.{name}").alias(f"longest_{name}") for name in _MEASURES
    ]
    max_edge_lengths = materialize(
        core.groupBy(*keys, col("src").alias("node")).agg(*max_edge_aggs)
    )
    # Candidate paths only come from a node's neighbours, which are at most its longest edge away.
    within_hop_bound, within_distance_bound = (
        col(name) + col(f"longest_{name}") >= col(f"front_{name}") for name in _MEASURES
    )
    is_dominated = (summary["hops"] > col("hops")) & (
        summary["distance"] >= col("distance")
    )

    steps = StepResults(
        start.select(
            *state_keys, summary, *(summary[name].alias(name) for name in _MEASURES)
        )
    )
    while not (frontier := steps[-1].filter(summary.isNotNull())).isEmpty():
        candidates = _merge_paths(
            _extend_paths(
                join_outgoing_edges(frontier, core, keys), keys, "there", "dst"
            ),
            state_keys,
            "way",
        )
        frontier_min_aggs = [
            F.min(summary[name]).alias(f"front_{name}") for name in _MEASURES
        ]
        retained_state = (
            steps[-1]
            .join(
                frontier.groupBy(*keys, "source").agg(*frontier_min_aggs),
                [*keys, "source"],
            )
            .join(max_edge_lengths, [*keys, "node"])
            .filter(within_hop_bound | within_distance_bound)
            .select(*state_keys, *_MEASURES)
        )
        best_measures = {name: least(name, summary[name]) for name in _MEASURES}
        pruned_summary = {"way": when(is_dominated, None).otherwise(summary)}
        steps.add(
            candidates.join(retained_state, state_keys, "full").withColumns(
                best_measures | pruned_summary
            )
        )
    return _merge_paths(steps.together().filter(summary.isNotNull()), state_keys, "way")


def ways_from(
    contraction: Contraction, sources: DataFrame, keys: Sequence[str], with_path: bool
) -> DataFrame:
    """Return a path summary per `source` and reachable `node`. The contraction can be reused."""
    rounds, core = contraction
    state_keys = [*keys, "source", "node"]
    is_removed = col("links").isNotNull()
    zero_hop = _path_struct(
        lit(0), lit(1), array("source") if with_path else array(), lit(0)
    )
    summaries = sources.select(
        *keys, "source", col("source").alias("node"), zero_hop.alias("way")
    )

    forward_paths_by_round = []
    for removed in rounds:
        joined = materialize(summaries.join(removed, [*keys, "node"], "left"))
        forward_paths_by_round.append(
            joined.filter(is_removed).select(*state_keys, "way")
        )
        extended = _extend_paths(
            joined.select("*", inline("links")), keys, "there", "dst"
        )
        summaries = _merge_paths(
            joined.filter(~is_removed).select(*state_keys, "way").union(extended),
            state_keys,
            "way",
        )

    resolved = StepResults(_search_core(summaries, core, keys))
    for removed, forward_paths in zip(
        reversed(rounds), reversed(forward_paths_by_round)
    ):
        links = removed.select(*keys, "node", inline("links"))
        neighbour_paths = (
            resolved.together()
            .withColumnRenamed("node", "dst")
            .join(links, [*keys, "dst"])
        )
        resolved.add(
            _merge_paths(
                forward_paths.union(
                    _extend_paths(neighbour_paths, keys, "back", "node")
                ),
                state_keys,
                "way",
            )
        )

    return resolved.together().select(*state_keys, "way.*")


def shortest_paths(
    edges: DataFrame, sources: DataFrame, keys: Sequence[str], with_path: bool = False
) -> DataFrame:
    """Compute hops and path counts from each source, plus distances if the edges are weighted."""
    summaries = ways_from(
        contract_with_paths(edges, keys, with_path), sources, keys, with_path
    )
    optional_cols = ["distance"] * ("weight" in edges.columns) + ["path"] * with_path
    path_count = col("path_count").try_cast("bigint")
    return summaries.select(*keys, "source", "node", "hops", path_count, *optional_cols)
