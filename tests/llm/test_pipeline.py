"""Tests for the corpus pipeline. The documents, benchmark item and password are synthetic."""

import pytest

import corpus_pipeline
from corate.plans.scratch import materialize
from corate.sources.tables import create_small_df
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(30, 100)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_small_df(
        spark, [(0, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_transforms_rows_and_preserves_columns(spark, data_dir):
    texts = [generate_text(80, 0), generate_text(80, 0), generate_text(81, 0)]
    texts += [
        f"{generate_text(60, 3)} {QUESTION}",
        f"{generate_text(40, 4)} password=hunter22",
    ]
    texts += [generate_text(6000, 5), None, "", "42 !", "неизвестный язык без метки"]
    input_rows = [
        (n, text, "xx" if n < 5 else None, None, None) for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_small_df(
            spark,
            [*input_rows, input_rows[4], (None, generate_text(20, 6), "xx", "web", 1)],
            SCHEMA,
        )
    )
    columns, doc_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 4, 5, None],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
    ]
    redacted = f"{generate_text(40, 4)} [REDACTED]"
    assert rows(docs.where("doc_id = 4"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    pieces = rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), "doc_id", "piece"
    )
    assert pieces[:4] == [(0, 0), (4, 0), (5, 0), (5, 1)]


def test_empty_corpus_returns_no_pieces(spark, data_dir):
    create_small_df(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
