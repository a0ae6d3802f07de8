"""Tests that timetable CSV exports check only string columns for quoting."""

import zipfile
from unittest import mock

from transitloom.sources import zipping


def test_numeric_columns_skip_quoting_check(spark, tmp_path, capsys):
    agencies = spark.range(1).selectExpr(
        "'town' slug", "id agency_id", "'a,' || id agency_name"
    )
    with mock.patch.object(
        zipping, "materialize", wraps=zipping.materialize
    ) as materialize_spy:
        zipping.write_feed_archives({"agency": agencies}, str(tmp_path / "out"))
    materialize_spy.call_args.args[0].explain()
    assert capsys.readouterr().out.count("RLIKE") == 1
    with zipfile.ZipFile(tmp_path / "out/timetable-town.zip") as archive:
        assert archive.read("agency.txt") == b'agency_id,agency_name\r\n0,"a,0"\r\n'
