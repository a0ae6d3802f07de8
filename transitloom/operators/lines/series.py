"""Time series of journey positions along a line or one of its corridors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from transitloom.execution import materialize
from transitloom.operators.graph.search import Graphs
from transitloom.operators.lines.layout import BACKWARD, FORWARD, STATION, LineAxes
from transitloom.operators.lines.observations import (
    JOURNEY_KEYS,
    LINE_DAY_KEYS,
    journey_window,
)

# Fallback branch labels for journeys that end where multiple termini are still reachable.
UNKNOWN_FORWARD = "Unknown fwd"
UNKNOWN_BACKWARD = "Unknown bwd"

# Positions within this many seconds are treated as equal.
_POSITION_TOLERANCE = 1e-6


def _explode_call_points(calls: DataFrame) -> DataFrame:
    """Explode each call into two rows: its arrival, then its departure."""
    events = posexplode(array("exp_arr_time", "exp_dep_time")).alias(
        "event", "point_time"
    )
    return calls.select("*", events).withColumn(
        "point_no", 2 * col("call_no") + col("event")
    )


def _points_with_order_flag(calls: DataFrame) -> DataFrame:
    """Return call points, with `in_order` false if a preceding point has a later timestamp."""
    running_max_time = F.max("point_time").over(
        Window.partitionBy(*JOURNEY_KEYS).orderBy("point_no")
    )
    return _explode_call_points(calls).withColumn(
        "in_order", col("point_time") == running_max_time
    )


def classify_journeys(calls: DataFrame, axes: LineAxes) -> DataFrame:
    """Determine each journey's `direction` along its line and its destination `branch`."""
    in_order_point_no = when(col("in_order"), col("point_no"))
    journeys = (
        _points_with_order_flag(calls)
        .groupBy(*JOURNEY_KEYS)
        .agg(
            min_by("station", in_order_point_no).alias("first_station"),
            max_by("station", in_order_point_no).alias("last_station"),
            max_by("station", "point_no").alias("station"),
        )
    )
    positions = axes.positions().drop("side")
    for endpoint in ("first", "last"):
        endpoint_positions = positions.toDF(
            *LINE_DAY_KEYS, f"{endpoint}_station", f"{endpoint}_position"
        )
        journeys = journeys.join(
            endpoint_positions, [*LINE_DAY_KEYS, f"{endpoint}_station"], "left"
        )

    position_delta = col("last_position") - col("first_position")
    is_forward = position_delta > _POSITION_TOLERANCE
    is_backward = position_delta < -_POSITION_TOLERANCE
    fallback_branch = when(is_forward, UNKNOWN_FORWARD).when(
        is_backward, UNKNOWN_BACKWARD
    )
    return (
        journeys.withColumn(
            "side", when(is_forward, FORWARD).when(is_backward, BACKWARD)
        )
        .join(axes.branches(), [*STATION, "side"], "left")
        .select(
            *JOURNEY_KEYS,
            "first_station",
            "last_station",
            col("side").alias("direction"),
            coalesce("endpoint", fallback_branch).alias("branch"),
        )
    )


def time_distance_series(calls: DataFrame, axes: LineAxes) -> DataFrame:
    """Return each journey's time-distance diagram points, dropping out-of-order timestamps."""
    return (
        _points_with_order_flag(calls)
        .filter("in_order")
        .join(classify_journeys(calls, axes), JOURNEY_KEYS)
        .join(axes.positions(), STATION, "left")
        .select(
            *JOURNEY_KEYS,
            "point_no",
            "station",
            "point_time",
            "position_s",
            "direction",
            "branch",
        )
    )


def farthest_stations(graphs: Graphs) -> DataFrame:
    """Return each line's `from_station` and `to_station` with the most stops between them."""
    column_mapping = {"source": "from_station", "node": "to_station"}
    return graphs.farthest_pairs().drop("hops").withColumnsRenamed(column_mapping)


def named_stations(graphs: Graphs, from_station: str, to_station: str) -> DataFrame:
    """Return the given stations (case-insensitive) as corridor endpoints for every line and day."""
    endpoint_cols = {
        "from_station": lit(from_station.lower()),
        "to_station": lit(to_station.lower()),
    }
    return graphs.edges.select(*LINE_DAY_KEYS).distinct().withColumns(endpoint_cols)


def corridor_path(graphs: Graphs, endpoints: DataFrame) -> DataFrame:
    """Return the station sequence of the minimum-hop path between each line's `endpoints`."""
    endpoints = materialize(endpoints)
    paths = graphs.shortest_paths(
        endpoints.withColumnRenamed("from_station", "source"), with_path=True
    )
    return (
        paths.withColumnsRenamed({"source": "from_station", "node": "to_station"})
        .join(endpoints, endpoints.columns, "left_semi")
        .select(
            *LINE_DAY_KEYS,
            posexplode("path").alias("path_index", "station"),
            "from_station",
            "to_station",
        )
    )


def corridor_series(calls: DataFrame, corridor: DataFrame) -> DataFrame:
    """Return journey points on the corridor. A journey with any forward step counts as forward."""
    step = col("path_index") - lag("path_index").over(journey_window())
    max_step = F.max("step").over(Window.partitionBy(*JOURNEY_KEYS))
    corridor_calls = (
        calls.join(corridor, STATION)
        .withColumn("step", step)
        .withColumn(
            "direction", when(max_step > 0, FORWARD).when(max_step < 0, BACKWARD)
        )
    )
    return _explode_call_points(corridor_calls).select(
        *JOURNEY_KEYS, "point_no", "station", "path_index", "direction", "point_time"
    )
