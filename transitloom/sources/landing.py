"""Readers that convert raw landing files into the library's input tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    split_part,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from transitloom.functions.clock import parse_instant, parse_local_timestamp
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.sources.responses import PAYLOAD_SCHEMAS

_DATASET_SCHEMA = """
    slug string, type string, updated string,
    history array<struct<
        id: bigint, updated_at: string, payload: struct<format: string, permanent_url: string>
    >>"""

# <endpoint>/[<line code>/[<stop point id>/]]<UTC time of the poll>.json
_RESPONSE_PATH_PATTERN = (
    rf"/({'|'.join(PAYLOAD_SCHEMAS)})/(?:([^/]+)/)?(?:([^/]+)/)?([0-9T]+)\.json\z"
)


class Landed(NamedTuple):
    """Valid rows for an input table, and rejected records with their rejection `reason`."""

    rows: DataFrame
    rejected: DataFrame


def _split_valid_and_rejected(
    df: DataFrame, reason: Column, *id_columns: str
) -> Landed:
    rejected = df.filter(reason.isNotNull()).select(*id_columns, reason.alias("reason"))
    return Landed(df.filter(reason.isNull()), rejected)


def _time_ordered_id(timestamp: Column, *hash_columns: Column | str) -> Column:
    """Build a deterministic ID that increases with `timestamp` at one-second resolution."""
    return unix_seconds(timestamp) * 2**30 + pmod(xxhash64(*hash_columns), lit(2**30))


def _read_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    return spark.read.format("binaryFile").options(**options).load(folder)


def _path_part(path: Column | str, position: int) -> Column:
    return split_part(path, lit("/"), lit(position))


def read_catalog(
    spark: SparkSession,
    datasets_path: str,
    archives_dir: str,
    watermarks_dir: str | None = None,
) -> Landed:
    """Build the `feed_archives` table from catalog JSON documents and downloaded archives.

    Archives are matched by file name to the last URL segment, and are null if not downloaded.
    Entries without an ID are assigned one in publication order.
    `watermarks_dir` holds the `<slug>/last_update.txt` files from a previous installation.
    """
    entry = col("entry")
    url = entry["payload"]["permanent_url"]
    published_at = parse_instant(entry["updated_at"])
    catalog = (
        spark.read.json(datasets_path, _DATASET_SCHEMA, multiLine=True, mode="FAILFAST")
        .withColumn("entry", explode("history"))
        .select(
            coalesce(entry["id"], _time_ordered_id(published_at, "slug", entry)).alias(
                "resource_id"
            ),
            "slug",
            col("type").alias("dataset_type"),
            parse_instant(col("updated")).alias("dataset_updated"),
            published_at.alias("updated_at"),
            entry["payload"]["format"].alias("payload_format"),
            url.alias("permanent_url"),
            _path_part(url, -1).alias("file_name"),
        )
    )
    reason = when(isnull("slug"), "no_slug").when(
        isnull("updated_at"), "no_publication_time"
    )
    catalog, rejected = _split_valid_and_rejected(
        catalog, reason, "resource_id", "slug", "permanent_url"
    )
    if watermarks_dir is None:
        catalog = catalog.withColumn("last_update", lit(None).cast("string"))
    else:
        watermark_text = btrim(col("content").cast("string"), lit(" \r\n"))
        watermarks = _read_binary_files(
            spark, watermarks_dir, "last_update.txt"
        ).select(
            _path_part("path", -2).alias("slug"), watermark_text.alias("last_update")
        )
        catalog = catalog.join(watermarks, "slug", "left")
    downloads = _read_binary_files(spark, archives_dir, "*").select(
        _path_part("path", -1).alias("file_name"), col("content").alias("archive")
    )
    return Landed(
        catalog.join(downloads, "file_name", "left").drop("file_name"), rejected
    )


def read_history_list(spark: SparkSession, path: str) -> DataFrame:
    """Read `resource_id` and `permanent_url` from a resource history CSV, deduplicated by ID.

    All entries with a missing or non-numeric ID are kept, with a null ID.
    """
    entries = spark.read.csv(path, header=True, multiLine=True, escape='"').select(
        col("resource_history_id").try_cast("long").alias("resource_id"),
        "permanent_url",
    )
    has_null_id = isnull("resource_id")
    deduplicated = (
        entries.filter(~has_null_id).groupBy("resource_id").agg(F.min("permanent_url"))
    )
    return entries.filter(has_null_id).union(deduplicated)


def read_response_files(
    spark: SparkSession, folder: str, network: Network = DEFAULT_NETWORK
) -> Landed:
    """Build the `live_responses` table from files containing one response body each.

    Paths look like `stop-monitoring/<line code>/<stop point id>/20250331T170000.json`, with the
    poll time in UTC and only the directories that apply to the endpoint. IDs are ordered by poll
    time because copying a file does not preserve its arrival time.
    """
    parts = (
        regexp_extract("path", _RESPONSE_PATH_PATTERN, group) for group in range(1, 5)
    )
    endpoint, line_code, stop_point_id, polled_at_text = (
        nullif(part, lit("")) for part in parts
    )
    polled_at = parse_local_timestamp(polled_at_text, "UTC")
    reason = when(polled_at.isNull(), "unknown_name")
    valid_files, rejected = _split_valid_and_rejected(
        _read_binary_files(spark, folder, "*.json"), reason, "path"
    )
    responses = valid_files.select(
        _time_ordered_id(polled_at, endpoint, line_code, stop_point_id).alias(
            "response_id"
        ),
        endpoint.alias("endpoint"),
        polled_at.alias("polled_at"),
        line_code.alias("line_code"),
        network.stop_ref(stop_point_id).alias("stop_ref"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("body"),
    )
    return Landed(responses, rejected)


def build_stop_register(
    stops: DataFrame,
    zones: DataFrame,
    perimeter: DataFrame,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Build the `stop_points` table from the three reference tables that a network publishes.

    `stops` has `arrid`, `arrname` and `zdaid`, `zones` has `zdaid` and `zdaname`, and `perimeter`
    maps each monitored `line` ref to its stop refs in `ns2_stoppointref`.
    """
    zone_names = zones.groupBy("zdaid").agg(F.min("zdaname").alias("zdaname"))
    monitored_lines = perimeter.groupBy(col("ns2_stoppointref").alias("stop_ref")).agg(
        sort_array(collect_set("line")).alias("perimeter_lines")
    )
    return (
        stops.dropna(subset=["arrid"])
        .groupBy(col("arrid").cast("string").alias("arrid"))
        .agg(F.max(struct("arrname", "zdaid")).alias("stop"))
        .select("arrid", "stop.*", network.stop_ref("arrid").alias("stop_ref"))
        .join(zone_names, "zdaid", "left")
        .join(monitored_lines, "stop_ref", "left")
        .select(
            "arrid",
            "arrname",
            col("zdaid").cast("string"),
            "zdaname",
            "perimeter_lines",
        )
    )
