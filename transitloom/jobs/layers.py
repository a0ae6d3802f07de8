"""Export GeoParquet map layers from the stored timetable history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, lit

from transitloom.execution import run_concurrently, materialize, scratch_scope
from transitloom.functions.geo import segments_wkb
from transitloom.jobs.history import open_history, read_history
from transitloom.operators.rows import union_all
from transitloom.operators.stops import layers
from transitloom.operators.stops.conflation import conflate_stations
from transitloom.operators.stops.routes import route_lines
from transitloom.sources.geoparquet import with_geo_metadata, write_geoparquet
from transitloom.sources.tables import export_table


def _stored_tables(
    spark: SparkSession, history_dir: str, slugs: set[str] | None = None
) -> dict[str, DataFrame]:
    return read_history(open_history(spark, history_dir), slugs, layers.LAYER_TABLES)


def _build_national_stops(history: dict[str, DataFrame], history_dir: str) -> DataFrame:
    datasets = materialize(layers.complete_datasets(history))
    if datasets.isEmpty():
        table_names = ", ".join(layers.LAYER_TABLES)
        raise ValueError(
            f"No dataset in {history_dir} has rows in all of: {table_names}"
        )
    return layers.national_stop_layer(history, datasets)


def export_stop_layer(
    spark: SparkSession, history_dir: str, output_dir: str, modes: Sequence[str] = ()
) -> DataFrame:
    """Write the stops of all complete datasets with geometry, optionally filtered by `modes`."""
    with scratch_scope(spark):
        stops = _build_national_stops(_stored_tables(spark, history_dir), history_dir)
        if modes:
            stops = stops.filter(arrays_overlap("modes", lit(list(modes))))
        return write_geoparquet(layers.with_geometry(stops), output_dir, "Point")


def export_main_stops(
    spark: SparkSession,
    history_dir: str,
    output_dir: str,
    slugs: set[str] | None = None,
) -> DataFrame:
    """Write top-level stations with geometry, optionally filtered by dataset `slugs`."""
    stations = layers.main_stops(_stored_tables(spark, history_dir, slugs))
    return write_geoparquet(layers.with_geometry(stations), output_dir, "Point", "slug")


def publish_stop_maps(
    spark: SparkSession, history_dir: str, output_dir: str
) -> DataFrame:
    """Write both stop layers for GIS tools, replacing the coordinate columns with a geometry.

    The layers are written to the `all_stops` and `main_stops` subfolders. Return all written rows,
    read back with their `layer` and the `encoding` and `crs` from their file's footer.
    """
    history = _stored_tables(spark, history_dir)

    def publish_layer(
        name: str, stops: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        points = layers.with_geometry(stops).drop("stop_lon", "stop_lat")
        written = write_geoparquet(
            points, f"{output_dir}/{name}", "Point", partition_by
        )
        return with_geo_metadata(written).select(lit(name).alias("layer"), "*")

    all_stops = layers.national_stop_layer(history, layers.complete_datasets(history))
    return union_all(
        run_concurrently(
            spark,
            lambda: publish_layer("all_stops", all_stops),
            lambda: publish_layer("main_stops", layers.main_stops(history), "slug"),
        )
    )


def export_route_lines(
    spark: SparkSession,
    history_dir: str,
    output_dir: str,
    slugs: set[str] | None = None,
) -> DataFrame:
    """Write routes with line geometry, optionally filtered by dataset `slugs`."""
    routes = route_lines(_stored_tables(spark, history_dir, slugs))
    routes_with_geometry = routes.withColumn("geometry", segments_wkb("segments"))
    return write_geoparquet(routes_with_geometry, output_dir, "MultiLineString", "slug")


def export_station_register(
    spark: SparkSession, history_dir: str, output_dir: str
) -> DataFrame:
    """Write every stop version with the physical station it belongs to."""
    with scratch_scope(spark):
        return export_table(
            conflate_stations(_stored_tables(spark, history_dir)), output_dir
        )
