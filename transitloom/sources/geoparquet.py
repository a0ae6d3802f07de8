"""GeoParquet I/O: Parquet with footer metadata declaring the geometry column and CRS for GIS tools.

Spark's writer can't add this metadata, so tasks write the files directly with PyArrow.
"""

import json
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from transitloom.execution import register_pickle_by_value
from transitloom.files import OwnFolder
from transitloom.sources.tables import EMPTY_PARTITION, read_export
from transitloom.sources.task_files import (
    AtomicFileWriter,
    Rows,
    open_for_ranges,
    stream_rows,
)

register_pickle_by_value(sys.modules[__name__])

GEOMETRY_COLUMN = "geometry"

# The EPSG:4326 CRS in PROJJSON. GeoParquet stores longitude first regardless of the CRS axis order.
_WGS_84 = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": "Latitude",
                "abbreviation": "Lat",
                "direction": "north",
                "unit": "degree",
            },
            {
                "name": "Longitude",
                "abbreviation": "Lon",
                "direction": "east",
                "unit": "degree",
            },
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}
# Characters that Spark escapes in partition directory names.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

Batches = Iterator[pa.RecordBatch]


def _split_by_partition(
    column: str | None, batches: Batches
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        if column is None:
            yield "", batch
            continue
        offset = 0
        for value, group in groupby(batch[column].to_pylist()):
            escaped = (
                _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
                or EMPTY_PARTITION
            )
            partition_batch = batch.drop_columns(column).slice(offset, len(list(group)))
            yield f"/{column}={escaped}", partition_batch
            offset += len(partition_batch)


def _write_files(
    folder: str, column: str | None, footer: dict, batches: Batches
) -> Batches:
    for partition_dir, group in groupby(
        _split_by_partition(column, batches), itemgetter(0)
    ):
        output_file = AtomicFileWriter(folder + partition_dir)
        partition_batches = map(itemgetter(1), group)
        first_batch = next(partition_batches)
        schema = first_batch.schema.with_metadata({"geo": json.dumps(footer)})
        with pq.ParquetWriter(output_file.stream, schema) as writer:
            for batch in chain([first_batch], partition_batches):
                writer.write_batch(batch)
        name = output_file.publish(f"part-{TaskContext.get().partitionId():05}.parquet")
        yield pa.record_batch({"file": [name]})


def write_geoparquet(
    df: DataFrame, folder: str, geometry_type: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows with a WKB `geometry` in degrees to a new directory and return the written data.

    `partition_by` must name a string column with no nulls. The `_SUCCESS` marker is written last.
    """
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": [geometry_type],
        "crs": _WGS_84,
    }
    footer = {
        "version": "1.1.0",
        "primary_column": GEOMETRY_COLUMN,
        "columns": {GEOMETRY_COLUMN: column_metadata},
    }
    output_dir = OwnFolder(df.sparkSession, folder, lasting=True)
    output_df = df
    if partition_by is not None:
        output_df = df.hint("rebalance", partition_by).sortWithinPartitions(
            partition_by
        )
    write_partition = partial(_write_files, output_dir.qualified, partition_by, footer)
    output_df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    (output_dir / "_SUCCESS").write_text("")
    return read_export(df.sparkSession, folder, df.schema, partition_by)


def _read_footers(files: Rows) -> Rows:
    for file in files:
        with open_for_ranges(unquote(file["file_path"])) as stream:
            footer = json.loads(pq.read_metadata(stream).metadata[b"geo"])
        column_metadata = footer["columns"][footer["primary_column"]]
        crs = "{authority}:{code}".format_map(column_metadata["crs"]["id"])
        yield file | {"encoding": column_metadata["encoding"], "crs": crs}


def with_geo_metadata(df: DataFrame) -> DataFrame:
    """Add `encoding` and `crs` columns to a GeoParquet scan from each source file's footer."""
    rows = df.withColumn("file_path", col("_metadata.file_path"))
    footer_schema = "file_path string, encoding string, crs string"
    footers = stream_rows(
        rows.select("file_path").distinct(), _read_footers, footer_schema
    )
    return rows.join(footers, "file_path").drop("file_path")
