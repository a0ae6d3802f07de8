"""Tests that file listing parallelism is capped for exports partitioned by dataset."""

from pyspark.sql.types import StructType

from tests.support.tasks import count_tasks
from transitloom.session import LISTING_PARALLELISM_KEY, get_listing_parallelism
from transitloom.sources.tables import read_export


def test_export_listing_avoids_one_task_per_directory(spark, tmp_path):
    session = spark.newSession()
    parallelism = int(get_listing_parallelism(spark))
    session.conf.unset(LISTING_PARALLELISM_KEY)
    for index in range(3 * parallelism):
        (tmp_path / f"slug=town-{index}").mkdir()
    schema = StructType.fromDDL("slug string, stop_id bigint")
    assert (
        count_tasks(
            session, lambda: read_export(session, str(tmp_path), schema, "slug")
        )
        == parallelism
    )
