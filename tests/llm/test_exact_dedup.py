"""Test exact deduplication within a batch and against the index of previous batches."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from transitloom.execution import materialize
from transitloom.llm import exact_dedup, queries
from transitloom.llm.exact_dedup import DigestIndex, text_digest
from transitloom.llm.identity import identity, select_by_identity


def reference_dedup_results(rows: list[tuple]):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text).digest()
        group_fields = {"keep_id": ids[0], "group_size": len(ids), "digest": digest}
        yield from (
            {"doc_id": id_, "kept": i == 0} | group_fields for i, id_ in enumerate(ids)
        )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = (
            connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table().to_pylist()
        )
    assert not all(row["kept"] for row in expected)
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, sample_dir)), expected
    )


def test_deduplicates_edge_case_rows_idempotently(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/it's an index")
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = list(reference_dedup_results(EDGE_CASE_ROWS))
    assert_same_rows(collect_rows(index.admit(docs).drop("identity")), expected)

    deduplicated = index.keep_new(docs)
    assert deduplicated.columns == docs.columns
    expected_retained = [{"doc_id": row["doc_id"]} for row in expected if row["kept"]]
    assert_same_rows(collect_rows(deduplicated.select("doc_id")), expected_retained)
    assert index.entries().count() == len(expected_retained)


def test_later_batches_are_deduplicated_against_persisted_index(
    spark, tmp_path, capsys
):
    index_dir = str(tmp_path / "index")
    DigestIndex(spark, index_dir, buckets=3).admit(
        documents(spark, [(1, "old"), (2, "OLD")])
    )
    reopened = DigestIndex(spark.newSession(), index_dir)
    batch = documents(
        spark, [(7, "Old"), (8, "new"), (9, "New"), *enumerate(map(str, range(50)))]
    )
    duplicates = DigestIndex(spark, index_dir).admit(batch).filter("doc_id != keep_id")
    assert collect_sorted_values(duplicates, "doc_id", "keep_id", "kept") == [
        (7, 2, False),
        (8, 9, False),
    ]
    assert (reopened.buckets, reopened.entries().count()) == (3, 52)

    digests = (
        spark.range(9).selectExpr("string(id) AS text").select(text_digest("text"))
    )
    DigestIndex(spark, index_dir).unseen(digests.toDF("digest")).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1

    reopened.compacted(str(tmp_path / "copy"), buckets=2)
    buckets = [
        pq.read_table(path) for path in (tmp_path / "copy/entries").glob("*.parquet")
    ]
    assert (len(buckets), sum(map(len, buckets))) == (2, 52)
    assert all(bucket == bucket.sort_by("digest") for bucket in buckets)


def test_bucket_count_is_set_by_first_batch_and_grows_on_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_ENTRIES_PER_BUCKET", 10)
    index = DigestIndex(spark, f"{tmp_path}/index")
    assert index.buckets is None and index.entries().isEmpty()
    for n_unique in (95, 150):
        index.admit(
            spark.range(300).selectExpr(
                "id AS doc_id", f"string(id % {n_unique}) AS text"
            )
        )
        assert (index.buckets, index.entries().count()) == (10, n_unique)
    compacted = index.compacted(f"{tmp_path}/copy")
    assert compacted.buckets == 15
    assert_same_rows(collect_rows(compacted.entries()), collect_rows(index.entries()))


def test_select_by_identity_shuffles_texts_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = session.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    select_by_identity(docs, materialize(docs.select(identity()))).explain()
    # One exchange shuffles the texts, the other the selected row identities.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_batch(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).admit(documents(spark, [])).isEmpty()
