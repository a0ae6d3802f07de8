"""Test the document-to-batch pipeline stages on synthetic and empty inputs."""

from collections import Counter, defaultdict
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, index_by_id, documents, generate_text
from tests.llm.test_byte_pairs import build_vocabulary_and_encoder
from tests.llm.test_packing import assert_valid_packing
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.faults import Interruption
from transitloom.execution import materialize


def test_each_stage_applies_and_preserves_clean_documents(spark):
    long_text = generate_text(3000, seed=5)
    clean_texts = {200 + n: generate_text(150, 200 + n) for n in range(20)}
    # The low-quality text and the email address are synthetic.
    dirty_texts = {
        100: " ### ".join(generate_text(90, 6).split()),
        101: generate_text(80, 7),
        102: generate_text(80, 7).replace("the", "The"),
        103: long_text,
        104: f"{long_text} more",
        105: f"Write to ann@example.org today. {generate_text(70, 8)}",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *dirty_texts.items(),
        *clean_texts.items(),
        (200, clean_texts[200]),
        (None, generate_text(70, 9)),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    schema, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == schema
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_values(docs_df, "doc_id")]
        )

    def with_clean_ids(*ids: int) -> list:
        return [None, 11, *ids, *clean_texts, 2**63 - 1]

    assert ids_by_stage == [
        with_clean_ids(101, 102, 103, 104, 105, 200),
        with_clean_ids(102, 103, 104, 105),
        with_clean_ids(102, 103, 105),
        with_clean_ids(102, 103, 105),
    ]
    final_rows = collect_rows(docs_df)
    assert index_by_id(final_rows, "text")[105].startswith("Write to [EMAIL] today.")
    assert clean_texts.items() <= index_by_id(final_rows, "text").items()
    assert all(row["n_chars"] == len(row["text"]) for row in final_rows)

    batches = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused"))
    texts = list(index_by_id(final_rows, "text").items())
    assert_valid_packing(
        batches, texts, 2048, 65_536, build_vocabulary_and_encoder("byte_bpe_50k")[1]
    )


def test_downstream_stages_handle_edge_cases_independently(spark):
    def count_output_rows(stage) -> Counter:
        output_rows = collect_rows(
            stage(spark, documents(spark, EDGE_CASE_ROWS), "unused")
        )
        return Counter((row["doc_id"], row["text"]) for row in output_rows)

    common_duplicates = [(None, None), (None, "one"), (3, "one")]
    exact_duplicates = [
        *common_duplicates,
        (0, None),
        (4, "Two Words"),
        (-(2**63), "two words"),
    ]
    near_duplicates = [
        *common_duplicates,
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        (4, "Two Words"),
        (5, "two words"),
    ]
    assert count_output_rows(corpus_pipeline.exact_dedup) == Counter(
        EDGE_CASE_ROWS
    ) - Counter(exact_duplicates)
    assert count_output_rows(corpus_pipeline.near_dedup) == Counter(
        EDGE_CASE_ROWS
    ) - Counter(near_duplicates)
    assert count_output_rows(corpus_pipeline.personal_data) == Counter(EDGE_CASE_ROWS)
    batches = collect_rows(
        corpus_pipeline.packing(spark, documents(spark, EDGE_CASE_ROWS), "unused")
    )
    assert_valid_packing(
        batches,
        EDGE_CASE_ROWS,
        2048,
        65_536,
        build_vocabulary_and_encoder("byte_bpe_50k")[1],
    )


def test_run_resumes_from_checkpoint_and_writes_masked_tokens(spark, tmp_path):
    # The email address and the secret are fake.
    pii_text = f'Ask ann@example.org for token = "0a1b2c3d4e5f6a7b8c9d". {generate_text(1500, 8)}'
    rows = [(1, pii_text), (2, generate_text(90, 9)), (3, "too short")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    stages = corpus_pipeline.STAGES
    work_dir = tmp_path / "work"
    failing_stages = [(name, mock.Mock(side_effect=Interruption)) for name, _ in stages]
    with mock.patch.object(corpus_pipeline, "STAGES", stages[:4] + failing_stages[4:]):
        with pytest.raises(Interruption):
            corpus_pipeline.run(spark, str(tmp_path), str(work_dir))
    with mock.patch.object(corpus_pipeline, "STAGES", failing_stages[:4] + stages[4:]):
        corpus_pipeline.run(spark, str(tmp_path), str(work_dir))

    assert sorted(path.name.split("-")[0] for path in work_dir.glob("*/")) == [
        "packing",
        "pii",
    ]
    packed_table = pq.read_table(work_dir / (work_dir / "packing.done").read_text())
    vocabulary, _ = build_vocabulary_and_encoder("byte_bpe_50k")
    token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    decoded = defaultdict(bytes)
    for sequence in packed_table.sort_by("piece").to_pylist():
        decoded[sequence["doc_id"]] += b"".join(
            map(token_by_id.get, sequence["token_ids"])
        )
    masked_text = f'Ask [EMAIL] for token = "[SECRET]". {generate_text(1500, 8)}'
    assert decoded == {1: masked_text.encode(), 2: rows[1][1].encode()}


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
