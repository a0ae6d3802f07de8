"""A national station register: which stops of all datasets and versions are one physical place.

Two stop versions are the same place if
- their names agree, but for spelling or one typing error, and they lie close together,
- one is the other's parent station, or
- they are successive versions of one publisher's id,
or if a chain of such matches joins them. The last two rules fail if the stops are far apart.
A stop without coordinates joins just one of its relatives, so it never links two places.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    atan2,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    degrees,
    explode,
    flatten,
    hypot,
    isnull,
    lag,
    length,
    lit,
    overlay,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from transitloom.execution import materialize
from transitloom.functions.geo import (
    earth_axes,
    grid_cell,
    grid_cells_within,
    is_located,
)
from transitloom.functions.names import name_key
from transitloom.operators.graph.components import connected_components
from transitloom.operators.rows import collect_sorted_set, union_all, with_group_totals
from transitloom.operators.stops.layers import STOP_KEYS, stop_modes
from transitloom.operators.stops.proximity import distance_between

SAME_NAME_WITHIN_M = 200.0
SAME_FAMILY_WITHIN_M = 500.0

_SITE_CELL_SIZE_M = 25.0
_SHORT_NAME_LENGTH = 8


def _with_sites(stops: DataFrame) -> DataFrame:
    """Give versions with one name key in one small cell the same `site`, so copies match once."""
    lat, lon = col("stop_lat"), col("stop_lon")
    located = is_located(lat, lon)
    keyed = stops.withColumns(
        {
            "stop_lat": when(located, lat),
            "stop_lon": when(located, lon),
            "name_key": name_key(col("stop_name")),
        }
    )
    cell = when(lat.isNotNull(), grid_cell(lat, lon, _SITE_CELL_SIZE_M).cast("string"))
    own_site = concat_ws(" ", lit("stop"), *STOP_KEYS)
    return keyed.withColumn(
        "site", coalesce(concat(cell, lit(" "), "name_key"), own_site)
    )


def _similar_names(names: DataFrame) -> DataFrame:
    """Per `region`, the name keys that are equal, or become so by losing at most one letter each.

    Joining on those shortened forms brings only similar names together. Digits must agree, and
    short names must agree whole.
    """
    name = col("name_key")

    def without_letter(place: Column) -> Column:
        is_digit = substring(name, place, 1).rlike(r"\p{N}")
        may_go = ~is_digit & (length(name) > _SHORT_NAME_LENGTH)
        return when(may_go, overlay(name, lit(""), place, 1)).otherwise(name)

    forms = array_distinct(
        transform(sequence(lit(1), length(name) + 1), without_letter)
    )
    shortened = names.distinct().withColumn("form", explode(forms))
    # Both sides are the very same plan, so they share one shuffle.
    alike = shortened.alias("own").join(shortened.alias("other"), ["region", "form"])
    pairs = alike.select(
        "region", "own.name_key", col("other.name_key").alias("other_key")
    )
    return pairs.distinct()


def _similar_name_pairs(versions: DataFrame, radius_m: float) -> DataFrame:
    """The pairs of close sites with similar names."""
    sites = materialize(
        versions.dropna(subset=["name_key", "stop_lat"])
        .groupBy("site", "name_key")
        .agg(F.min(struct("stop_lat", "stop_lon")).alias("position"))
        .select("site", "name_key", "position.*")
    )
    lat = col("stop_lat")
    lon = col("stop_lon")
    side_m = 5 * radius_m
    site = struct("site", lat, lon)
    around = grid_cells_within(lat, lon, side_m, radius_m)
    # Names are compared in regions so wide that few sites are near a border and count twice.
    region_m = 10 * side_m
    regions = explode(grid_cells_within(lat, lon, region_m, radius_m)).alias("region")
    similar = materialize(_similar_names(sites.select(regions, "name_key")))
    region = grid_cell(lat, lon, region_m).alias("region")
    probes = sites.select(site.alias("a"), "name_key", region, around.alias("cell"))
    targets = sites.select(
        site.alias("b"), "name_key", grid_cell(lat, lon, side_m).alias("cell")
    )
    return (
        probes.join(similar, ["region", "name_key"])
        .withColumn("cell", explode("cell"))
        .join(targets.withColumnRenamed("name_key", "other_key"), ["cell", "other_key"])
        .filter(
            (col("a.site") < col("b.site")) & (distance_between("a", "b") <= radius_m)
        )
    )


def _related_stop_pairs(versions: DataFrame, radius_m: float) -> DataFrame:
    """Each version paired with its parent and its predecessor, unless those lie far off.

    One without coordinates is paired with a single relative: a located one if it can be, and its
    own parent or predecessor rather than a child or successor.
    """
    place = struct("site", "stop_lat", "stop_lon")
    parents = versions.select(
        "slug", col("stop_id").alias("parent_station_id"), place.alias("b")
    )
    successive = Window.partitionBy("slug", "original_stop_id").orderBy("stop_id")
    elders = [
        versions.join(parents, ["slug", "parent_station_id"]),
        versions.dropna(subset=["original_stop_id"]).withColumn(
            "b", lag(place).over(successive)
        ),
    ]
    ranked = [
        of.select(place, "b", lit(n)).toDF("a", "b", "rank")
        for n, of in enumerate(elders)
    ]
    pairs = materialize(union_all(ranked).filter(col("a.site") != col("b.site")))
    preferred = F.min(struct(isnull("b.stop_lat"), "rank", "b"))["b"]
    attached = (
        pairs.union(pairs.select("b", "a", col("rank") + len(elders)))
        .filter(isnull("a.stop_lat"))
        .groupBy("a")
        .agg(preferred.alias("b"))
    )
    return (
        pairs.filter(distance_between("a", "b") <= radius_m)
        .drop("rank")
        .unionByName(attached)
    )


def _station_aggregates() -> list[Column]:
    """Aggregates of a station's stops: a lasting id, a name, their centre, datasets and modes."""
    x, y, z = (avg(axis) for axis in earth_axes(col("stop_lat"), col("stop_lon")))
    name = col("stop_name")
    is_child = col("parent_station_id").isNotNull()
    eldest = F.min(struct("first_seen", *STOP_KEYS))
    # Prefer a station's name to a platform's, mixed case to capitals, and short to long.
    naming = struct(is_child, name == upper(name), length(name), name)
    modes = array_distinct(array_compact(flatten(collect_sorted_set("modes"))))
    return [
        concat_ws(":", eldest["slug"], eldest["stop_id"]).alias("station_id"),
        F.min(when(name.isNotNull(), naming))["stop_name"].alias("station_name"),
        F.round(degrees(atan2(z, hypot(x, y))), 6).alias("station_lat"),
        F.round(degrees(atan2(y, x)), 6).alias("station_lon"),
        count("*").alias("station_stops"),
        count_distinct("slug").alias("station_datasets"),
        sort_array(modes).alias("station_modes"),
    ]


def conflate_stations(
    history: Mapping[str, DataFrame],
    name_radius_m: float = SAME_NAME_WITHIN_M,
    family_radius_m: float = SAME_FAMILY_WITHIN_M,
) -> DataFrame:
    """One row per stop version, with the station it belongs to.

    A station takes its id from its oldest stop, so it keeps it as further stops join.
    """
    versions = materialize(_with_sites(history["stops"]))
    matches = [
        _similar_name_pairs(versions, name_radius_m),
        _related_stop_pairs(versions, family_radius_m),
    ]
    links = union_all(
        [pairs.select("a.site", "b.site").toDF("src", "dst") for pairs in matches]
    )
    members = materialize(
        versions.join(
            connected_components(links).withColumnRenamed("node", "site"),
            "site",
            "left",
        )
        .withColumn("component", coalesce("component", "site"))
        .join(stop_modes(history), STOP_KEYS, "left")
    )
    stations = with_group_totals(members, ["component"], *_station_aggregates())
    summary = [name for name in stations.columns if name not in members.columns]
    return stations.select(*STOP_KEYS, "original_stop_id", "stop_name", *summary)
