"""Validating, profiling and reading timetable archives."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from transitloom.execution import materialize
from transitloom.functions.clock import clock_seconds, parse_compact_date
from transitloom.functions.codes import (
    BIKE_RULES,
    BOARDING_RULES,
    LOCATION_TYPES,
    label,
)
from transitloom.functions.numbers import parse_double, parse_int
from transitloom.operators.rows import collect_sorted_set
from transitloom.sources.archives import (
    is_header,
    raw_cells,
    filter_file_records,
    typed_cells,
    unpack_archives,
    drop_corrupt_archive_records,
)
from transitloom.sources.gtfs import (
    CALENDAR_FILES,
    DATE_COLUMNS,
    FILE_FIELDS,
    REQUIRED_FILES,
    TIME_COLUMNS,
    Field,
)

FAILED_STATUSES = ["bad_zip", "missing_file", "missing_column", "bad_number"]


def _lookup_by_file(values: dict[str, list], element_type: str) -> Column:
    """The list that goes with a row's file."""
    lists = [lit(listed).cast(f"array<{element_type}>") for listed in values.values()]
    return try_element_at(map_from_arrays(lit(list(values)), array(*lists)), "file")


def _unparseable_indices(
    applies: Callable[[Field], bool], parse: Callable[[Column], Column]
) -> Column:
    """The places, in a record of any file, of the filled cells of such fields that don't parse."""
    places = {
        file: [place for place, field in enumerate(fields) if applies(field)]
        for file, fields in FILE_FIELDS.items()
    }

    def is_bad(place: Column) -> Column:
        text = get("cells", place)
        return (text != "") & parse(text).isNull()

    return F.filter(_lookup_by_file(places, "int"), is_bad)


def _bad_number_indices() -> Column:
    ints = _unparseable_indices(lambda field: field.kind == "int", parse_int)
    return concat(
        ints, _unparseable_indices(lambda field: field.kind == "double", parse_double)
    )


def _has_bad_number() -> Column:
    """Whether `_bad_numbers` has any. Unlike a function over a list, this is compiled."""
    found = lit(False)
    for kind, parse in {"int": parse_int, "double": parse_double}.items():
        files_by_place = defaultdict(list)
        for file, fields in FILE_FIELDS.items():
            for place, field in enumerate(fields):
                if field.kind == kind:
                    files_by_place[place].append(file)
        for place, files in files_by_place.items():
            text = get("cells", place)
            found |= col("file").isin(files) & (text != "") & parse(text).isNull()
    return coalesce(found, lit(False))


def _missing_columns() -> Column:
    """The required columns that a header lacks."""
    required = {
        file: [field.name for field in fields if field.required]
        for file, fields in FILE_FIELDS.items()
    }
    return array_except(_lookup_by_file(required, "string"), "cells")


def validate_archives(archives: DataFrame, unpacked: DataFrame) -> DataFrame:
    """Add each archive's `status`, the `files` found in it and their number of `records`.

    The status is the first that applies of the `FAILED_STATUSES`, or else 'ok'.
    """
    per_file = unpacked.groupBy("resource_id", "file").agg(
        count_if(~is_header()).alias("records"),
        bool_or(is_header() & (size(_missing_columns()) > 0)).alias("missing_column"),
        bool_or(~is_header() & _has_bad_number()).alias("bad_number"),
    )
    findings = per_file.groupBy("resource_id").agg(
        collect_sorted_set("file").alias("files"),
        F.sum("records").alias("records"),
        bool_or(col("file").isNull()).alias("bad_zip"),
        bool_or("missing_column").alias("missing_column"),
        bool_or("bad_number").alias("bad_number"),
    )

    files = coalesce("files", array())
    bad_zip = col("bad_zip")
    has_calendar = arrays_overlap(files, lit(CALENDAR_FILES))
    lacks_file = (size(array_except(lit(REQUIRED_FILES), files)) > 0) | ~has_calendar
    status = (
        when(bad_zip, "bad_zip")
        .when(lacks_file, "missing_file")
        .when(col("missing_column"), "missing_column")
        .when(col("bad_number"), "bad_number")
        .otherwise("ok")
    )
    return archives.join(findings, "resource_id", "left").select(
        *archives.columns,
        status.alias("status"),
        when(bad_zip, None).otherwise(files).alias("files"),
        when(bad_zip, None).otherwise(zeroifnull("records")).alias("records"),
    )


def column_coverage(archives: DataFrame) -> DataFrame:
    """For each column that any publisher supplies, how widely, and how well it is filled."""
    column = ["resource_id", "file", "place"]
    cells = unpack_archives(archives, as_published=True).select(
        "resource_id",
        "file",
        "line_no",
        posexplode_outer("cells").alias("place", "cell"),
    )
    # Header and records are counted apart first, which keeps the big aggregate free of strings.
    columns = materialize(
        cells.groupBy(*column, when(is_header(), col("cell")).alias("column_name"))
        .agg(
            count_if(~is_header()).alias("cells"),
            count_if(~is_header() & (col("cell") != "")).alias("filled_cells"),
        )
        .groupBy(*column)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ["column_name", "cells", "filled_cells"]
            )
        )
    )
    columns = drop_corrupt_archive_records(columns)
    files = columns.groupBy("file").agg(
        count_distinct("resource_id").alias("with_file")
    )
    return (
        columns.filter(col("place").isNotNull())
        .join(archives.select("resource_id", "slug"), "resource_id")
        .groupBy("file", "column_name")
        .agg(
            count("*").alias("archives"),
            count_distinct("slug").alias("datasets"),
            F.sum("cells").alias("cells"),
            F.sum("filled_cells").alias("filled_cells"),
        )
        .join(files, "file")
        .withColumn("coverage", col("archives") / col("with_file"))
        .withColumnRenamed("file", "file_name")
        .drop("with_file")
    )


def archive_problems(unpacked: DataFrame) -> DataFrame:
    """One row per unreadable archive, missing column and unreadable number, time or date."""
    bad_cells = concat(
        _bad_number_indices(),
        _unparseable_indices(lambda field: field.name in TIME_COLUMNS, clock_seconds),
        _unparseable_indices(
            lambda field: field.name in DATE_COLUMNS, parse_compact_date
        ),
    )
    names = _lookup_by_file(
        {file: [field.name for field in FILE_FIELDS[file]] for file in FILE_FIELDS},
        "string",
    )

    def problem(
        reason: str, column_name: Column | None, detail: Column | None
    ) -> Column:
        values = {"reason": reason, "column_name": column_name, "detail": detail}
        return struct(
            *(lit(values[name]).cast("string").alias(name) for name in values)
        )

    def bad_cell(place: Column) -> Column:
        return problem("unreadable_cell", get(names, place), get("cells", place))

    missing = transform(
        _missing_columns(), lambda name: problem("missing_column", name, None)
    )
    problems = (
        when(col("file").isNull(), array(problem("bad_zip", None, get("cells", 0))))
        .when(is_header(), missing)
        .otherwise(transform(bad_cells, bad_cell))
    )
    found = unpacked.select("resource_id", "file", "line_no", inline(problems))
    return drop_corrupt_archive_records(materialize(found))


def archive_stops(unpacked: DataFrame) -> DataFrame:
    """The stop records of all archives; a stop that gives no location type is a plain 'stop'."""
    text = raw_cells("stops")
    value = typed_cells("stops")
    code = when(text["location_type"] != "", value["location_type"]).otherwise(0)
    return filter_file_records(unpacked, "stops").select(
        "resource_id",
        "line_no",
        value["stop_id"].alias("original_stop_id"),
        *(value[name].alias(name) for name in ["stop_name", "stop_lat", "stop_lon"]),
        label(code, LOCATION_TYPES).alias("location_type"),
        value["parent_station"].alias("original_parent_station_id"),
    )


def archive_trips(unpacked: DataFrame) -> DataFrame:
    """The trip records of all archives; bikes are 'unknown' only where the column exists."""
    text = raw_cells("trips")
    value = typed_cells("trips")
    names = ["trip_id", "route_id", "service_id", "trip_headsign", "trip_short_name"]
    code = when(text["bikes_allowed"] == "", 0).otherwise(value["bikes_allowed"])
    return filter_file_records(unpacked, "trips").select(
        "resource_id",
        "line_no",
        *(value[name].alias(name) for name in names),
        (value["direction_id"] != 0).alias("opposite_direction"),
        label(code, BIKE_RULES).alias("bikes_allowed"),
    )


def archive_stop_times(unpacked: DataFrame) -> DataFrame:
    """The stop time records of all archives, with clock times as seconds."""
    text = raw_cells("stop_times")
    value = typed_cells("stop_times")
    return filter_file_records(unpacked, "stop_times").select(
        "resource_id",
        "line_no",
        *(value[name].alias(name) for name in ["trip_id", "stop_id", "stop_sequence"]),
        clock_seconds(text["arrival_time"]).alias("arrival_s"),
        clock_seconds(text["departure_time"]).alias("departure_s"),
        label(value["pickup_type"], BOARDING_RULES).alias("pickup_type"),
        label(value["drop_off_type"], BOARDING_RULES).alias("drop_off_type"),
        (value["timepoint"] != 0).alias("exact_times"),
    )
