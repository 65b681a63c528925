"""Tests for the corpus pipeline. The toxic word and the password are synthetic test data."""

import pytest

import corpus_pipeline
from tests.llm.support import random_text, with_conflicting_columns, write_corpus
from tests.support import create_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_QUESTION = random_text(999, 20)
INJECTED_DOCS = {
    100: f"{random_text(100, 40)}. You snarf!",
    101: random_text(1, 60).upper(),
    102: f"{random_text(102, 30)} {BENCHMARK_QUESTION} {random_text(103, 30)}",
    103: f"password: made.up {random_text(104, 30)}",
    104: None,
    105: "",
    106: random_text(106, 100_000),
}


def corpus(output_dir, rows):
    labels = create_arrow_table(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)],
        "doc_id bigint, toxic int",
    )
    benchmark = create_arrow_table(
        [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )
    return write_corpus(
        output_dir,
        documents=create_arrow_table(rows, DOCS_SCHEMA),
        labels=labels,
        benchmark=benchmark,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = {
        doc_id: random_text(doc_id, 60) + (". Snarf" if doc_id % 5 == 0 else "")
        for doc_id in range(100)
    } | INJECTED_DOCS
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return corpus(tmp_path_factory.mktemp("corpus"), [*rows, rows[2]])


def test_each_stage_drops_or_modifies_only_expected_rows(spark, folder, tmp_path):
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    rows_before, stage_diffs = docs.collect(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).dtypes == docs.dtypes
        docs = spark.read.parquet(str(tmp_path / name))
        rows_after = docs.collect()
        stage_diffs.append(
            (
                sorted(row.doc_id for row in set(rows_before) - set(rows_after)),
                len(rows_before) - len(rows_after),
            )
        )
        rows_before = rows_after
    assert stage_diffs == [
        (list(range(0, 101, 5)), 21),
        ([101, 105], 3),
        ([102], 1),
        ([103], 0),
    ]


def test_pipeline_end_to_end(spark, folder):
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert sorted(rows_by_id) == [
        *(doc_id for doc_id in range(100) if doc_id % 5),
        103,
        104,
        106,
    ]
    assert rows_by_id[103].text.startswith("password: [SECRET] ") and rows_by_id[
        103
    ].n_chars == len(rows_by_id[103].text)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, corpus(tmp_path, []))
    assert mixed_df.count() == 0 and mixed_df.columns[-3:] == [
        "epoch",
        "block",
        "position",
    ]
