"""Tests for toxicity training, scoring and filtering. The insults are made-up nonsense words."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df, get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

INSULTS = ["grummel", "snarf", "blörk"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_document(seed, is_toxic):
    rng = random.Random(seed)
    sentences = [random_text(seed * 100 + i, 8) for i in range(rng.randint(3, 12))]
    if is_toxic:
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    docs = documents(
        spark, [generate_document(*label) for label in labels] + EDGE_CASE_TEXTS
    )
    return docs, create_df(
        spark,
        [*labels, (None, 1), (1, None), (0, 0), (300, 1), (301, 0), (999, 1)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    texts = [
        f"Ünï 😀! {generate_document(seed, seed % 2)}" for seed in range(1000, 1060)
    ]
    for seed, (row, text) in enumerate(
        zip(collect_sorted_by_id(score_toxicity(documents(spark, texts), model)), texts)
    ):
        toxic_sentences = [
            sentence
            for sentence in text[7:-1].split(". ")
            if sentence.split()[-1] in INSULTS
        ]
        assert (row.score >= 0.3) == seed % 2
        assert [
            text[sentence.start : sentence.end] for sentence in row.sentences
        ] == toxic_sentences


def test_sentence_scores_combine_by_noisy_or(spark, model):
    sentences = ["w1 w2", "snarf", "w3", "snarf"]
    *sentence_rows, doc_row = collect_sorted_by_id(
        score_toxicity(documents(spark, [*sentences, "!\n".join(sentences)]), model)
    )
    assert 1 - doc_row.score == pytest.approx(
        math.prod(1 - row.score for row in sentence_rows)
    )
    assert len(doc_row.sentences) == 2


def test_scores_edge_case_and_very_long_texts(spark, model):
    long_text = random_text(1, 600_000)
    *edge_cases, clean, toxic = collect_sorted_by_id(
        score_toxicity(
            documents(spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text}. Snarf"]),
            model,
        )
    )
    assert [row.score for row in edge_cases[:4]] == [0] * 4
    assert all(row.score < 0.01 and not row.sentences for row in [*edge_cases, clean])
    assert [sentence[:2] for sentence in toxic.sentences] == [
        (len(long_text) + 2, len(long_text) + 7)
    ]


def test_drop_toxic_preserves_clean_rows_including_duplicates(spark, model):
    docs = documents(spark, [None, "w1 w2", "w1 grummel"])
    assert (
        collect_sorted_by_id(drop_toxic(docs.union(docs), model))
        == collect_sorted_by_id(docs.union(docs))[:4]
    )
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_training_is_independent_of_partitioning_and_respects_byte_limit(
    training, model
):
    docs, labels = training
    assert (
        train_toxicity(docs.repartition(5), labels.repartition(3)).weights.tolist()
        == model.weights.tolist()
    )
    assert not train_toxicity(docs, labels, bytes_per_label=10).features.size


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(0, 1)]])
def test_training_handles_empty_or_single_class_labels(spark, training, labels):
    scores = score_toxicity(
        training[0],
        train_toxicity(training[0], create_df(spark, labels, LABELS_SCHEMA)),
    )
    min_score, max_score = scores.agg(F.min("score"), F.max("score")).first()
    assert min_score == 0 and (max_score > 0) == (labels == [(0, 1)]) and max_score <= 1


def test_held_out_accuracy(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("sf0.1", "labels")
    }
    rows = queries.toxicity_scores(spark, get_sample_data_dir("sf0.1")).collect()
    pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(rows) == 10_000
    assert pairs.count((1, 1)) > 0.85 * (pairs.count((1, 1)) + pairs.count((0, 1)))
    assert pairs.count((1, 0)) < 0.01 * pairs.count((0, 0))
