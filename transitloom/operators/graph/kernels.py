"""Vectorized graph kernels that run on executors, for graphs already checked to fit in a task.

Each input row packs one graph into list columns. A kernel processes many rows as disjoint subgraphs
of a single graph, and tags each result with the index of its input `row`.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Chunks = Iterator[dict[str, pa.Array | np.ndarray]]

# Process chunks of about this many array elements to bound each task's memory usage.
_PORTION = 1 << 20


def run_on_rows(
    kernel: Callable[..., Chunks],
    keys: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run the kernel on the list columns of each slice of rows and attach the keys to its output."""
    for batch in batches:
        list_cols = batch.drop_columns(keys).schema.names
        for start, length in _batch_slices(
            batch[list_cols[0]].value_lengths().to_numpy()
        ):
            batch_slice = batch.slice(start, length)
            for chunk in kernel(
                **{name: _flatten_lists(batch_slice[name]) for name in list_cols}
            ):
                rows = chunk.pop("row")
                yield pa.record_batch(
                    {key: batch_slice[key].take(rows) for key in keys} | chunk
                )


def _batch_slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split items into contiguous slices by cumulative size, as (start, length) pairs."""
    slice_ids = np.cumsum(sizes, dtype=np.int64) // _PORTION
    return zip(*np.unique(slice_ids, return_index=True, return_counts=True)[1:])


def _flatten_lists(lists: pa.ListArray) -> pa.RecordBatch:
    """Flatten lists of structs into a batch, adding each struct's input `row` index."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths())
    return pa.RecordBatch.from_struct_array(lists.flatten()).append_column(
        "row", pa.array(rows)
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


class _NodeIndex:
    """Assigns integer IDs to the nodes in the given columns, ordered by row and then by name."""

    def __init__(self, *columns: tuple[pa.RecordBatch, str]):
        names = pa.concat_arrays([table[column] for table, column in columns])
        rows = np.concatenate([table["row"] for table, _ in columns])
        dictionary = pc.unique(names).sort()
        codes = rows * len(dictionary) + pc.index_in(names, dictionary).to_numpy()
        distinct, node_ids = np.unique(codes, return_inverse=True)
        self.rows = distinct // len(dictionary)
        self.names = dictionary.take(distinct % len(dictionary))
        self.columns = np.split(
            node_ids, np.cumsum([len(table) for table, _ in columns[:-1]])
        )


class _Adjacency:
    """Adjacency index over edges sorted by src and dst, for searches from the given sources."""

    def __init__(self, edges: pa.RecordBatch, sources: pa.RecordBatch):
        self.nodes = _NodeIndex((edges, "src"), (edges, "dst"), (sources, "source"))
        src_ids, dst_ids, self._roots = self.nodes.columns
        self.stride = dst_ids - src_ids
        self.first_edge = np.searchsorted(src_ids, np.arange(len(self.nodes.rows) + 1))
        self._work = np.bincount(edges["row"])[sources["row"]]

    def searches(self) -> Iterator["_Search"]:
        """Search from all sources, in batches that fit in memory."""
        for start, length in _batch_slices(self._work):
            yield _Search(self, self._roots[start : start + length])


class _Search:
    """A breadth-first search with one state per (root, node) pair within each root's graph."""

    def __init__(self, graph: _Adjacency, roots: np.ndarray):
        self._graph, rows = graph, graph.nodes.rows
        begin, end = (
            np.searchsorted(rows, rows[roots], side) for side in ("left", "right")
        )
        self.node_of = _concat_ranges(begin, end - begin)
        self.root_of = np.repeat(roots, end - begin)
        self._starts = frontier = np.flatnonzero(self.node_of == self.root_of)

        self.hops = np.full(len(self.node_of), -1, np.int32)
        self.path_count = (self.node_of == self.root_of).astype(float)
        self.steps = []
        self._parent = np.full(len(self.hops), -1)
        first_visit = np.full(len(self.hops), np.iinfo(np.int64).max)
        while frontier.size:
            self.hops[frontier] = len(self.steps)
            origin, edge, target = self._leaving(frontier)
            unvisited = self.hops[target] < 0
            origin = origin[unvisited]
            edge = edge[unvisited]
            target = target[unvisited]
            self.steps.append((origin, edge, target))
            np.add.at(self.path_count, target, self.path_count[origin])
            # The frontier stays sorted by path, so the first visit is lexicographically smallest.
            np.minimum.at(first_visit, target, np.arange(len(target)))
            is_first = first_visit[target] == np.arange(len(target))
            frontier = target[is_first]
            self._parent[frontier] = origin[is_first]

    def _leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (state, edge, next state) arrays for all outgoing edges of `states`."""
        first_edge = self._graph.first_edge
        nodes = self.node_of[states]
        degree = first_edge[nodes + 1] - first_edge[nodes]
        origin = np.repeat(states, degree)
        edge = _concat_ranges(first_edge[nodes], degree)
        return origin, edge, origin + self._graph.stride[edge]

    def distances(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted shortest-path distance to each state."""
        distance = np.full(len(self.hops), np.inf)
        frontier = self._starts
        distance[frontier] = 0
        while frontier.size:
            origin, edge, target = self._leaving(frontier)
            candidate = distance[origin] + weights[edge]
            frontier = np.unique(target[candidate < distance[target]])
            np.minimum.at(distance, target, candidate)
        return distance

    def exact_path_counts(self) -> pa.Array:
        """Return the number of minimum-hop paths to each state, or null on int64 overflow."""
        counts = (self.node_of == self.root_of).astype(np.int64)
        for origin, _, target in self.steps:
            np.add.at(counts, target, counts[origin])
        return pa.array(counts, mask=(counts < 0) | (self.path_count > 1.5 * 2**63))

    def paths(self, states: np.ndarray) -> pa.ListArray:
        """Return node names along the lexicographically smallest minimum-hop path to each state."""
        ends = np.cumsum(self.hops[states] + 1)
        nodes = np.empty(ends[-1], np.int64)
        positions = ends - 1
        while states.size:
            nodes[positions] = self.node_of[states]
            has_parent = self._parent[states] >= 0
            states = self._parent[states][has_parent]
            positions = positions[has_parent] - 1
        return pa.ListArray.from_arrays(
            np.append(0, ends), self._graph.nodes.names.take(nodes)
        )


def shortest_paths(
    edges: pa.RecordBatch, sources: pa.RecordBatch, with_path: bool
) -> Chunks:
    """Yield hops and path counts from each source, plus distances if the edges are weighted."""
    graph = _Adjacency(edges, sources)
    for search in graph.searches():
        metrics = {"hops": search.hops, "path_count": search.exact_path_counts()}
        if "weight" in edges.schema.names:
            metrics["distance"] = search.distances(edges["weight"].to_numpy())
        reached = np.flatnonzero(search.hops >= 0)
        for start, length in _batch_slices(search.hops[reached] + 1):
            states = reached[start : start + length]
            root = search.root_of[states]
            node = search.node_of[states]
            chunk = {
                "source": graph.nodes.names.take(root),
                "node": graph.nodes.names.take(node),
            }
            chunk |= {name: values.take(states) for name, values in metrics.items()}
            if with_path:
                chunk["path"] = search.paths(states)
            yield chunk | {"row": graph.nodes.rows[node]}


def farthest_pairs(edges: pa.RecordBatch, sources: pa.RecordBatch) -> Chunks:
    """Yield the smallest (source, node) pair with the most hops, per row and search batch."""
    graph = _Adjacency(edges, sources)
    for search in graph.searches():
        rows = graph.nodes.rows[search.node_of]
        farthest_first = np.lexsort((-search.hops, rows))
        states = farthest_first[np.unique(rows, return_index=True)[1]]
        endpoints = {"source": search.root_of[states], "node": search.node_of[states]}
        names = {
            column: graph.nodes.names.take(nodes) for column, nodes in endpoints.items()
        }
        yield names | {"hops": search.hops[states], "row": rows[states]}


def shortened_pairs(edges: pa.RecordBatch, sources: pa.RecordBatch) -> Chunks:
    """Count the (source, node) pairs per row whose distance is less than their hop count."""
    graph = _Adjacency(edges, sources)
    for search in graph.searches():
        is_shortened = search.distances(edges["weight"].to_numpy()) < search.hops
        rows, starts = np.unique(graph.nodes.rows[search.node_of], return_index=True)
        yield {
            "row": rows,
            "pairs": np.add.reduceat(is_shortened, starts, dtype=np.int64),
        }


def edge_loads(edges: pa.RecordBatch, sources: pa.RecordBatch) -> Chunks:
    """Yield each edge's share of minimum-hop paths from the sources, summed over all targets."""
    load = np.zeros(len(edges))
    for search in _Adjacency(edges, sources).searches():
        dependency = np.zeros(len(search.hops))
        for origin, edge, target in reversed(search.steps):
            flow = (
                search.path_count[origin]
                / search.path_count[target]
                * (1 + dependency[target])
            )
            np.add.at(dependency, origin, flow)
            np.add.at(load, edge, flow)
    yield {"row": edges["row"], "src": edges["src"], "dst": edges["dst"], "load": load}


def components(links: pa.RecordBatch) -> Chunks:
    """Yield each node's component (named after its smallest node) and the component size."""
    nodes = _NodeIndex((links, "src"), (links, "dst"))
    (left, right), label = nodes.columns, np.arange(len(nodes.rows))
    while (label[left] != label[right]).any():
        endpoint_labels = label[left], label[right]
        np.minimum.at(label, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels))
        while (label != label[label]).any():
            label = label[label]
    result = {
        "component": nodes.names.take(label),
        "component_size": np.bincount(label)[label],
    }
    yield {"row": nodes.rows, "node": nodes.names} | result


def _members_by_group(
    group_ids: np.ndarray, num_groups: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup function that returns the indices of all items in the given groups."""
    order = np.argsort(group_ids, kind="stable")
    offsets = np.searchsorted(group_ids[order], np.arange(num_groups + 1))
    return lambda groups: order[
        _concat_ranges(offsets[groups], offsets[groups + 1] - offsets[groups])
    ]


def earliest_arrivals(
    calls: pa.RecordBatch, walks: pa.RecordBatch, origins: pa.RecordBatch, start_s: int
) -> Chunks:
    """Yield the earliest arrival in seconds at each stop from each origin, using trips and walks.

    `calls` must be in trip order. Each round scans only trips serving a stop improved last round.
    """
    stops = _NodeIndex(
        (calls, "stop_id"),
        (walks, "stop_id"),
        (walks, "to_stop_id"),
        (origins, "origin_stop_id"),
    )
    stop, walk_from, walk_to, origin = stops.columns
    unreachable, not_boarded = 1 << 62, 1 << 32
    board_s, alight_s = (
        calls[name].cast(pa.int64()).fill_null(-unreachable).to_numpy()
        for name in ("board_s", "leave_s")
    )
    is_trip_start = calls["call_no"].to_numpy() == 0
    walk_s = walks["walk_s"].to_numpy()
    trip = np.cumsum(is_trip_start) - 1
    calls_by_stop, walks_by_stop = (
        _members_by_group(ids, len(stops.rows)) for ids in (stop, walk_from)
    )
    calls_by_trip = _members_by_group(trip, is_trip_start.sum())

    def search(frontier: np.ndarray) -> np.ndarray:
        arrivals = np.full(len(stops.rows), unreachable)
        arrivals[frontier] = start_s
        while frontier.size:
            call_idx = calls_by_trip(np.unique(trip[calls_by_stop(frontier)]))
            walk_idx = walks_by_stop(frontier)
            boarded_s = np.where(
                board_s[call_idx] >= arrivals[stop[call_idx]],
                board_s[call_idx],
                not_boarded,
            )
            # Offset each trip below all earlier ones so the running minimum resets per trip.
            trip_offset = trip[call_idx] * 2 * not_boarded
            first_board_s = np.roll(
                np.minimum.accumulate(boarded_s - trip_offset) + trip_offset, 1
            )
            alight_idx = call_idx[
                ~is_trip_start[call_idx] & (alight_s[call_idx] >= first_board_s)
            ]
            reached = np.r_[stop[alight_idx], walk_to[walk_idx]]
            candidates = np.r_[
                alight_s[alight_idx], arrivals[walk_from[walk_idx]] + walk_s[walk_idx]
            ]
            frontier = np.unique(reached[candidates < arrivals[reached]])
            np.minimum.at(arrivals, reached, candidates)
        return arrivals

    # The rows' timetables are disjoint, so a single search can handle one origin from every row.
    origin_rows = stops.rows[origin]
    origin_ranks = np.arange(len(origin)) - np.searchsorted(origin_rows, origin_rows)
    for rank in np.unique(origin_ranks):
        batch_origins = origin[origin_ranks == rank]
        arrivals = search(batch_origins)
        reachable = np.flatnonzero(arrivals < unreachable)
        stop_origins = batch_origins[
            np.searchsorted(stops.rows[batch_origins], stops.rows[reachable])
        ]
        names = {
            "origin_stop_id": stops.names.take(stop_origins),
            "stop_id": stops.names.take(reachable),
        }
        yield names | {"arrival_s": arrivals[reachable], "row": stops.rows[reachable]}
