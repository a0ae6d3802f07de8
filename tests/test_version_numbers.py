"""Tests that new versions are assigned IDs in their sorted partitions without another shuffle."""

from transitloom.operators.timetable import versions


def test_ids_are_consecutive_across_partitions_with_single_shuffle(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    materialize = versions.materialize
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plans = []

    def materialize_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(versions, "materialize", materialize_spy)
    schema = "slug string, line_no bigint, id bigint, snapshot_no bigint, first_seen timestamp"
    stored = session.createDataFrame(
        [("1", -1, 41, versions.STORED_SENTINEL, None)], schema
    )
    new_versions = session.range(300).selectExpr(
        "string(id % 3) slug",
        "id line_no",
        "id DIV 100 snapshot_no",
        "now() snapshot_at",
    )
    actual = versions.append_versions(stored, new_versions, "id", ["line_no"])
    expected = [(-1, 41)] + [
        (line, line // 3 + 42 * (line % 3 == 1)) for line in range(300)
    ]
    assert actual.select("line_no", "id").sort("line_no").collect() == expected
    assert plans[0].count("Exchange") == 1
