"""Tests for jobs running in a Spark session without the recommended configuration."""

from transitloom.execution import materialize, limit_broadcast_size
from transitloom.session import COMPRESSION_FACTOR_KEY
from transitloom.sources.store import TableStore


def test_commit_does_not_broadcast_highly_compressed_table(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.unset(COMPRESSION_FACTOR_KEY)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    ids = materialize(session.range(100_000))

    def build_self_join():
        df = ids.join(ids, "id").selectExpr("'town' slug", "id")
        df.explain()
        return df

    TableStore(session, str(tmp_path), "slug").commit({"rows": build_self_join})
    assert "Broadcast" not in capsys.readouterr().out
    assert session.conf.get(COMPRESSION_FACTOR_KEY, None) is None


def test_existing_compression_factor_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(COMPRESSION_FACTOR_KEY, "2")
    with limit_broadcast_size(session):
        assert session.conf.get(COMPRESSION_FACTOR_KEY) == "2"
    assert session.conf.get(COMPRESSION_FACTOR_KEY) == "2"
