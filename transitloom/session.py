"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

COMPRESSION_FACTOR_KEY = "spark.sql.sources.fileCompressionFactor"
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Timetables compress very well, so estimates from file size alone risk oversized broadcasts.
    COMPRESSION_FACTOR_KEY: "8",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A row can hold an entire archive, so allow row groups to be flushed after very few rows.
    "spark.hadoop.parquet.page.size.row.check.min": "1",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and graph searches run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_listing_parallelism(spark: SparkSession) -> str:
    """Return the task count for partition discovery. Spark defaults to one task per directory."""
    return str(max(spark.sparkContext.defaultParallelism, 16))


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by `settings`.

    These settings do not affect results, so the library also works with your own session.
    """
    settings = SETTINGS | (settings or {})
    spark = (
        SparkSession.builder.appName("transitloom").config(map=settings).getOrCreate()
    )
    if not spark.sparkContext.getConf().contains(LISTING_PARALLELISM_KEY):
        spark.conf.set(LISTING_PARALLELISM_KEY, get_listing_parallelism(spark))
    return spark
