"""Geospatial queries on stops."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.execution import new_scratch_path
from transitloom.jobs import layers as jobs
from transitloom.operators.stops import conflation
from transitloom.operators.stops.layers import LAYER_TABLES
from transitloom.operators.timetable.history import HistoryMerge
from transitloom.sources.tables import read_feed


def conflate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stop version across all datasets to its physical station."""
    merge = HistoryMerge(read_feed(spark, data_dir))
    return conflation.conflate_stations(merge.tables(*LAYER_TABLES))
