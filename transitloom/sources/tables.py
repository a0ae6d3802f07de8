"""Read and write plain Parquet tables: inputs in a data folder and exported results."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    try_to_date,
    unix_micros,
)
from pyspark.sql.types import StringType, StructType

from transitloom.execution import limit_listing_parallelism
from transitloom.files import SharedPath
from transitloom.sources.gtfs import FILE_FIELDS, Feed

# The folder name Spark gives to an empty partition value.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CALL_FILE_SCHEMA = """
    line_ref string, journey_ref string, dest_ref string, dest_name string, stop_ref string,
    longtrain boolean, dep_status string, arr_status string, exp_dep_time timestamp,
    exp_arr_time timestamp, aim_dep_time timestamp, aim_arr_time timestamp"""
SCHEMAS = (
    {
        "feed_archives": """
        resource_id bigint, slug string, dataset_type string, dataset_updated timestamp,
        last_update string, updated_at timestamp, payload_format string, permanent_url string,
        archive binary""",
        "live_responses": """
        response_id bigint, endpoint string, polled_at timestamp, line_code string,
        stop_ref string, http_status int, body string""",
        "daily_calls": f"file_date date, {CALL_FILE_SCHEMA}",
        "stop_points": """
        arrid string, arrname string, zdaid string, zdaname string,
        perimeter_lines array<string>""",
    }
    | {
        f"gtfs_{name}": "slug string, snapshot_at timestamp, line_no bigint, "
        + ", ".join(f"{field.name} {field.kind}" for field in fields)
        for name, fields in FILE_FIELDS.items()
    }
)


def date_in_file_name() -> Column:
    """Extract the date suffix from a row's Parquet file name, or null if there is none."""
    return try_to_date(
        regexp_extract("_metadata.file_name", r"([0-9-]{10})\.parquet\z", 1)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema.

    `daily_calls` may also be a folder of files named `yyyy-MM-dd.parquet` without a date column.
    In that case, a row with no date in either the column or the file name raises an error.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if name != "daily_calls" or not SharedPath(spark, path).matches(
        "????-??-??.parquet"
    ):
        return df
    date_error = raise_error(
        concat(lit("No date for the calls in "), "_metadata.file_path")
    )
    return df.withColumn(
        "file_date", coalesce("file_date", date_in_file_name(), date_error)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def read_timetable_file(
    spark: SparkSession, data_dir: str, name: str, wanted: Column | None = None
) -> DataFrame:
    """Read one GTFS file across all unpacked snapshots; publication time sets the merge order."""
    df = read_table(spark, data_dir, f"gtfs_{name}")
    if wanted is not None:
        df = df.filter(wanted)
    return df.withColumn("snapshot_no", unix_micros("snapshot_at"))


def read_feed(spark: SparkSession, data_dir: str, wanted: Column | None = None) -> Feed:
    """Read all unpacked snapshots. The optional `wanted` predicate filters by row or by file."""
    return Feed(spark, partial(read_timetable_file, spark, data_dir, wanted=wanted))


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    null_row_df = (
        spark.range(1).select(lit(None).cast(row_type).alias("row")).select("row.*")
    )
    return null_row_df.filter(lit(False))


def restore_partition_column(
    df: DataFrame, schema: StructType, partition_by: str
) -> DataFrame:
    """Restore the partition column after a partitioned write moves it last and turns '' to null."""
    if isinstance(schema[partition_by].dataType, StringType):
        df = df.withColumn(partition_by, coalesce(partition_by, lit("")))
    return df.select(*schema.names)


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_by: str | None = None,
) -> DataFrame:
    """Read an exported table with its original schema."""
    with limit_listing_parallelism(spark):
        df = spark.read.schema(schema).parquet(folder)
    return (
        df
        if partition_by is None
        else restore_partition_column(df, schema, partition_by)
    )


def export_table(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a folder that must not exist yet, and read it back.

    With `partition_by`, each value gets a subfolder and large partitions are split across tasks.
    """
    output_df = df if partition_by is None else df.hint("rebalance", partition_by)
    output_df.write.parquet(folder, partitionBy=partition_by)
    return read_export(df.sparkSession, folder, df.schema, partition_by)
