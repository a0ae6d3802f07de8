"""Tests that unpacked records support column pruning and join to snapshots without a shuffle."""

from transitloom.operators.timetable.archives import validate_archives
from transitloom.sources.archives import build_archive_feed, write_unpacked
from transitloom.sources.gtfs import FILE_FIELDS

UNPACKED_SCHEMA = "resource_id bigint, file string, line_no bigint, cells array<string>"
HEADER = [f"column_{index}" for index in range(30)]
ROWS = [
    (1, "stops", 0, HEADER),
    (1, "stops", 1, ["S1", "Harbour", "48.5", "2.5", "", None]),
    (2, None, None, ["cut short"]),
]


def test_archive_feed_prunes_unused_cells_and_avoids_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    rows, records = write_unpacked(session.createDataFrame(ROWS, UNPACKED_SCHEMA))
    non_data_rows = rows.filter("line_no IS DISTINCT FROM 1").sort("resource_id")
    assert [row.cells for row in non_data_rows.collect()] == [HEADER, ["cut short"]]

    snapshots = session.range(1, 2).selectExpr(
        "id resource_id",
        "'town' slug",
        "id snapshot_no",
        "timestamp_micros(id) snapshot_at",
    )
    stops = build_archive_feed(records, snapshots).stops.select("slug", "stop_lat")
    stops.explain("formatted")
    plan = capsys.readouterr().out
    assert "cell_2" in plan and "cell_1" not in plan and ") Exchange" not in plan
    assert stops.collect() == [("town", 48.5)]


def test_validates_all_numeric_fields_without_higher_order_functions(spark, capsys):
    fields = [(file, field) for file in FILE_FIELDS for field in FILE_FIELDS[file]]
    rows = []
    for resource_id, (file, invalid_field) in enumerate(fields):
        rows += [
            (resource_id, name, 0, [field.name for field in FILE_FIELDS[name]])
            for name in FILE_FIELDS
        ]
        # The unparseable value is synthetic test data.
        rows += [
            (
                resource_id,
                file,
                1,
                [
                    "4,5" if field == invalid_field else ""
                    for field in FILE_FIELDS[file]
                ],
            )
        ]
        rows += [(resource_id, file, 2, [None] * len(FILE_FIELDS[file]))]
    archives = spark.range(len(fields)).toDF("resource_id")
    validated = validate_archives(
        archives, spark.createDataFrame(rows, UNPACKED_SCHEMA)
    )
    validated.explain("extended")
    assert "lambdafunction" not in capsys.readouterr().out
    statuses = [row.status for row in validated.sort("resource_id").collect()]
    assert statuses == [
        "ok" if field.kind == "string" else "bad_number" for _, field in fields
    ]
