"""Toxicity scoring with multiple-instance learning: train on document labels, score individual sentences.

A logistic model predicts the probability p that a sentence is toxic from its words. A document is toxic if any of its
sentences is: P = 1 - Π(1 - p) (noisy-OR). Fitting P to the document labels trains the sentence model, which can
then locate toxic sentences without any sentence-level labels.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    TokenizedTexts,
    hash_strings,
    list_array,
    map_texts,
    iter_text_slices,
    split_words,
    struct_array,
    sanitize_text,
)
from tillhouse.sources.scratch import materialize, scratch_folder

THRESHOLD = 0.3

# Each word is hashed in full and by these prefix lengths, so an unseen inflection shares weights with its stem.
STEM_BYTES = (4, 5, 6, 7, 8)

_SMOOTHING, _MIN_EVIDENCE = 10, 1.2
_STARTING_BIAS = -7.0
_STEP_SIZE = 0.2
_STEPS = 300


class ToxicityModel(NamedTuple):
    """Sentence-level logistic model: log-odds are ``bias`` plus a weight per occurrence of the sorted ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class _TokenizedSentences(NamedTuple):
    """Tokenized sentences. Word ``i`` is ``vocabulary[codes[i]]``; ``firsts`` indexes each sentence's first word."""

    words: TokenizedTexts
    vocabulary: pa.Array
    codes: np.ndarray
    firsts: np.ndarray
    text_of: np.ndarray


def _tokenize_sentences(texts: pa.Array) -> _TokenizedSentences:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    delimiter_offsets = np.flatnonzero(
        np.logical_or.reduce([words.data == delimiter for delimiter in b".!?\n"])
    )
    starts = np.unique(np.append(np.searchsorted(words.starts, delimiter_offsets), 0))
    starts = starts[starts < len(encoded)]
    return _TokenizedSentences(
        words,
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        words.text_of(starts),
    )


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of feature hashes per word. A stem longer than the word maps to 0, which never has a weight."""
    words = pc.utf8_lower(vocabulary).cast(pa.large_binary())
    lengths = pc.binary_length(words).to_numpy()
    prefixes = words.to_numpy(zero_copy_only=False).astype("S8").view("<u8")
    stems = (
        np.where(lengths >= size, prefixes & np.uint64(256**size - 1), 0)
        for size in STEM_BYTES
    )
    return np.column_stack([hash_strings(words), *stems])


def _feature_indices(features: np.ndarray, known_features: np.ndarray) -> np.ndarray:
    """Return each feature's index in ``known_features``, or ``len(known_features)`` if it is unknown."""
    indices = pc.index_in(
        features.ravel(), value_set=pa.array(known_features)
    ).fill_null(len(known_features))
    return indices.to_numpy().reshape(features.shape)


def _hazards(logits: np.ndarray) -> np.ndarray:
    """Compute -log(1 - p), which is additive over a document's sentences under noisy-OR."""
    return np.logaddexp(0, logits)


def _count_words_by_label(texts: pa.Array, toxic: np.ndarray) -> pa.Table:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    text_idx, codes = np.divmod(
        pc.unique(text_idx << 32 | encoded.indices.to_numpy()).to_numpy(), 2**32
    )
    counts = (
        np.bincount(codes[toxic[text_idx] == label], minlength=len(encoded.dictionary))
        for label in (True, False)
    )
    return pa.table([encoded.dictionary, *counts], ["word", "toxic", "clean"])


def _select_features(
    texts: pa.Array, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are several times more frequent in toxic than in clean texts, and their log ratios."""
    counts = pa.concat_tables(
        _count_words_by_label(texts[batch], toxic[batch])
        for batch in iter_text_slices(texts)
    )
    counts = counts.group_by("word", use_threads=False).aggregate(
        [("toxic", "sum"), ("clean", "sum")]
    )
    features = _hash_features(counts["word"].combine_chunks())
    unique_features, inverse = np.unique(features.ravel(), return_inverse=True)
    toxic_counts = counts["toxic_sum"].to_numpy()
    clean_counts = counts["clean_sum"].to_numpy()

    def smoothed_rate(word_counts: np.ndarray) -> np.ndarray:
        feature_counts = np.bincount(inverse, np.repeat(word_counts, features.shape[1]))
        return (
            feature_counts
            * (toxic_counts.sum() + clean_counts.sum())
            / max(word_counts.sum(), 1)
            + _SMOOTHING
        )

    log_ratios = np.log(smoothed_rate(toxic_counts) / smoothed_rate(clean_counts))
    is_selected = (log_ratios > _MIN_EVIDENCE) & (unique_features != 0)
    return unique_features[is_selected], log_ratios[is_selected]


def _build_sentence_features(
    texts: pa.Array, known_features: np.ndarray
) -> list[np.ndarray]:
    """Return each sentence's text index, plus the sentence and feature indices of each known feature occurrence."""
    chunks, offset = [np.empty((3, 0), np.int64)], 0
    for batch in iter_text_slices(texts):
        _, vocabulary, codes, starts, text_idx = _tokenize_sentences(texts[batch])
        indices = _feature_indices(_hash_features(vocabulary), known_features)[codes]
        rows, cols = np.nonzero(indices < len(known_features))
        chunks.append(
            (
                batch.start + text_idx,
                offset + np.searchsorted(starts, rows, "right") - 1,
                indices[rows, cols],
            )
        )
        offset += len(starts)
    return [np.concatenate(column) for column in zip(*chunks)]


def _minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Minimise using Adam with linear learning rate decay, clipping the parameters to ``lower_bounds``."""
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        gradient = grad_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(
            params - _STEP_SIZE * (1 - step / _STEPS) * direction, lower_bounds
        )
    return params


def _fit(
    texts: pa.Array, toxic: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> ToxicityModel:
    """Minimise the weighted document-level log loss under noisy-OR, with L2 regularisation on the weights.

    Features with a higher log ratio are penalised less; otherwise any rare word in a toxic document would explain the
    label as well as its insults do. Weights are non-negative, so harmless words cannot offset toxic ones.
    """
    features, log_ratios = (
        _select_features(texts, toxic)
        if len(texts)
        else (np.empty(0, np.uint64), np.empty(0))
    )
    text_idx, sentence_idx, feature_idx = _build_sentence_features(texts, features)
    if not toxic[text_idx].any():
        return ToxicityModel(features, log_ratios, -np.inf)
    prior_mean = (log_ratios - _MIN_EVIDENCE) / 2
    l2 = penalty / log_ratios**4

    def grad_fn(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        hazards = _hazards(
            bias + np.bincount(sentence_idx, weights[feature_idx], len(text_idx))
        )
        doc_hazards = np.bincount(text_idx, hazards, len(texts)).clip(1e-12, 500)
        logit_grad = (sample_weights * np.where(toxic, -1 / np.expm1(doc_hazards), 1))[
            text_idx
        ] * -np.expm1(-hazards)
        weight_grad = np.bincount(
            feature_idx, logit_grad[sentence_idx], len(features)
        ) + l2 * (weights - prior_mean)
        return np.append(weight_grad, logit_grad.sum())

    params = _minimize_adam(
        grad_fn,
        np.append(log_ratios / 2, _STARTING_BIAS),
        np.append(np.zeros(len(features)), -np.inf),
    )
    is_active = params[:-1] > 0
    return ToxicityModel(features[is_active], params[:-1][is_active], float(params[-1]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_label: int = 2_500,
    bytes_per_label: int = 2**23,
    penalty: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train the sentence model on the documents that ``labels`` marks as toxic (1) or clean (0).

    Training uses a deterministic random sample of whole texts, capped at ``documents_per_label`` documents and
    ``bytes_per_label`` total bytes per label, and reweighted to the true label distribution. Null ids and labels are
    ignored, an id with conflicting labels is treated as toxic, and texts are deduplicated. If no toxic text contains
    any words, the model scores everything 0.
    """
    valid = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") > 0).alias("toxic"),
    ).dropna()
    labelled = valid.groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        labelled = materialize(labelled.join(texts, "id", "left_semi"), scratch)
        totals = dict(labelled.groupBy("toxic").count().collect())
        clean_ids, toxic_ids = (
            labelled.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("id"), "id")
            .limit(documents_per_label)
            for label in (False, True)
        )
        num_bytes = F.octet_length("text")
        window = Window.partitionBy("toxic").orderBy(F.xxhash64("text"), "text")
        candidates = texts.join(F.broadcast(clean_ids.union(toxic_ids)), "id").filter(
            num_bytes <= bytes_per_label
        )
        cumulative = (
            candidates.select("toxic", "text")
            .distinct()
            .withColumn("bytes", F.sum(num_bytes).over(window))
        )
        sample = cumulative.filter(F.col("bytes") <= bytes_per_label).toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("bytes", "ascending")])
    toxic = sample["toxic"].to_numpy()
    raw_weights = (
        np.where(toxic, totals.get(True, 0), totals.get(False, 0))
        / np.bincount(toxic)[toxic.astype(int)]
    )
    sample_weights = raw_weights * len(toxic) / max(sum(totals.values()), 1)
    return _fit(sample["text"].combine_chunks(), toxic, sample_weights, penalty)


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    words, vocabulary, codes, first_words, text_idx = _tokenize_sentences(texts)
    word_weights = np.append(model.weights, 0)[
        _feature_indices(_hash_features(vocabulary), model.features)
    ].sum(axis=1)
    hazards = _hazards(model.bias + np.add.reduceat(word_weights[codes], first_words))
    sentence_scores = -np.expm1(-hazards)
    scores = -np.expm1(-np.bincount(text_idx, hazards, len(texts)).astype(float))

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_idx, sentence_scores)
    flagged = np.flatnonzero(
        (scores >= threshold)[text_idx]
        & (sentence_scores >= np.minimum(max_scores, threshold)[text_idx])
    )
    span_text_idx = text_idx[flagged]
    last_words = np.append(first_words[1:], len(codes))[flagged] - 1
    continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (
            words.text_starts[span_text_idx],
            words.starts[first_words[flagged]],
            words.ends[last_words],
        )
    )
    spans = struct_array(
        start=starts - text_starts,
        end=ends - text_starts,
        score=sentence_scores[flagged],
    )
    return struct_array(
        score=scores, sentences=list_array(spans, span_text_idx, len(texts))
    )


def toxicity(
    text: Column | str, model: ToxicityModel, threshold: float = THRESHOLD
) -> Column:
    """Return a text's toxicity ``score`` (0 to 1) and, if it meets the threshold, the flagged ``sentences``.

    A sentence is flagged if it meets the threshold on its own; if none does, the highest-scoring one is, including
    ties. Each has a ``score`` and ``start``/``end`` code point offsets spanning its first to last word. Sentences are
    split on ``.``, ``!``, ``?`` and line feeds. Null texts and texts without words score 0.
    """
    result_type = "struct<score: double, sentences: array<struct<start: bigint, end: bigint, score: double>>>"
    return map_texts(
        text, lambda texts: _score_texts(texts, model, threshold), result_type
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``score`` and ``sentences`` for every input row, including duplicates, without a shuffle."""
    scored = docs.select(
        F.col(id_column).alias("id"),
        toxicity(text_column, model, threshold).alias("found"),
    )
    return scored.select(F.col("id").alias(id_column), "found.*")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows that score below the threshold, preserving all columns. Null and empty texts are kept."""
    return docs.filter(toxicity(text_column, model, threshold)["score"] < threshold)
