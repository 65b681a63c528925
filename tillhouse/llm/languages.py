"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram binds its letters: their vectors are rotated by position
and multiplied, which gives a vector nearly orthogonal to every other trigram's. A text's profile bundles (sums) its
trigram vectors, and a language's prototype bundles those of all its training texts. A text is assigned the language
whose prototype has the highest cosine similarity. Trigrams are weighted by the square root of their count, so that
repeated lines and heavily duplicated documents do not dominate.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    map_texts,
    sizes_to_offsets,
    iter_text_slices,
    struct_array,
    sanitize_text,
)

DIMENSIONS = 2048
UNDETERMINED = "und"

# The prototypes are sent to every task. Training rejects more labels than this, as they are unlikely to be languages.
MAX_LANGUAGES = 2_000

_CODE_BITS, _SPACE = 21, ord(" ")
_TEXTS_AT_ONCE, _TRIGRAMS_AT_ONCE = 1024, 1024


class LanguageModel(NamedTuple):
    """Sorted language labels and their prototypes, one L2-normalized row per language."""

    languages: list[str]
    prototypes: np.ndarray


class _TrigramCounts(NamedTuple):
    """A sparse count matrix in COO format, sorted by column.

    Trigram ``codes[columns[i]]`` occurs ``counts[i]`` times in row ``rows[i]``.
    """

    codes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased code points and the text index of each, skipping texts without letters.

    Letters and marks are kept. Each run of other characters collapses to one space, and each text starts and ends
    with a space.
    """
    lowered = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        f" {'  '.join(lowered.to_numpy(zero_copy_only=False))} ".encode("utf-32-le"),
        np.uint32,
    )
    offsets = sizes_to_offsets(pc.utf8_length(lowered).to_numpy() + 2)
    class_table = np.zeros(code_points.max() + 1, np.uint8)
    for code_point in pc.unique(code_points).to_pylist():
        class_table[code_point] = {"L": 2, "M": 1}.get(
            unicodedata.category(chr(code_point))[0], 0
        )
    char_classes = class_table[code_points]
    keep_mask = (char_classes | np.roll(char_classes, 1)) > 0
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.maximum.reduceat(char_classes, offsets[:-1]) == 2, np.diff(offsets)
    )
    text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    return np.where(char_classes, code_points, _SPACE)[keep_mask], text_idx[keep_mask]


def _count_trigrams(texts: pa.Array, text_to_row: np.ndarray) -> _TrigramCounts:
    code_points, text_idx = _normalize_code_points(texts)
    code_points = code_points.astype(np.int64)
    in_same_text = text_idx[:-2] == text_idx[2:]
    codes = (
        code_points[:-2] << 2 * _CODE_BITS
        | code_points[1:-1] << _CODE_BITS
        | code_points[2:]
    )
    encoded = pa.array(codes[in_same_text]).dictionary_encode()
    keys = (
        encoded.indices.to_numpy().astype(np.int64) << 32
        | text_to_row[text_idx[2:][in_same_text]]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return _TrigramCounts(
        encoded.dictionary.to_numpy(), keys & 2**32 - 1, keys >> 32, counts
    )


def _bundle_trigram_vectors(
    trigrams: _TrigramCounts, n_rows: int, dimensions: int, dtype: type
) -> np.ndarray:
    """Compute each row's weighted sum of trigram vectors. Weights are integers, so summation order does not matter."""
    code_points = np.stack(
        [trigrams.codes >> shift * _CODE_BITS & 2**_CODE_BITS - 1 for shift in range(3)]
    )
    letters, letter_idx = np.unique(code_points, return_inverse=True)
    # A set bit represents -1, so element-wise multiplication becomes XOR on packed bits.
    signs = np.zeros((len(letters), dimensions), np.uint8)
    for row, letter in enumerate(letters.tolist()):
        signs[row] = np.random.PCG64(letter).random_raw(dimensions) >> 63
    rotated = [np.packbits(np.roll(signs, shift, axis=1), axis=1) for shift in range(3)]

    profiles = np.zeros((n_rows, dimensions), dtype)
    for start in range(0, len(trigrams.codes), _TRIGRAMS_AT_ONCE):
        last, middle, first = letter_idx.reshape(3, -1)[
            :, start : start + _TRIGRAMS_AT_ONCE
        ]
        vectors = np.unpackbits(
            rotated[2][first] ^ rotated[1][middle] ^ rotated[0][last],
            axis=1,
            count=dimensions,
        )
        entries = slice(
            *np.searchsorted(trigrams.columns, [start, start + len(vectors)])
        )
        active_rows, row_idx = np.unique(trigrams.rows[entries], return_inverse=True)
        weights = np.zeros((len(active_rows), len(vectors)), dtype)
        weights[row_idx, trigrams.columns[entries] - start] = np.rint(
            4 * np.sqrt(trigrams.counts[entries])
        )
        profiles[active_rows] += weights @ (1 - 2 * vectors.view(np.int8)).astype(dtype)
    return profiles


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _count_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            languages = batch["language"][chunk].dictionary_encode()
            codes, rows, columns, counts = _count_trigrams(
                batch["text"][chunk], languages.indices.to_numpy()
            )
            labels = languages.dictionary.take(rows)
            yield pa.record_batch(
                {"language": labels, "code": codes[columns], "count": counts}
            )


def _bundle_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, rows = (
            encoded := batch["language"].dictionary_encode()
        ).dictionary, encoded.indices.to_numpy()
        trigrams = _TrigramCounts(
            batch["code"].to_numpy(),
            rows,
            np.arange(len(batch)),
            batch["count"].to_numpy(),
        )
        sums = _bundle_trigram_vectors(trigrams, len(languages), dimensions, np.float64)
        language_idx, axes = np.divmod(np.arange(sums.size), dimensions)
        yield pa.record_batch(
            {
                "language": languages.take(language_idx),
                "axis": axes,
                "value": sums.ravel(),
            }
        )


def train_languages(
    docs: DataFrame,
    dimensions: int = DIMENSIONS,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train one prototype per language on all of its texts, without truncation or deduplication.

    Rows with a null language or no letters are ignored. Trigram counts are shuffled instead of the texts.
    """
    labelled = docs.select(
        F.col(language_column).cast("string"), sanitize_text(text_column)
    ).toDF("language", "text")
    sums = (
        labelled.dropna()
        .mapInArrow(
            _count_trigrams_by_language, "language string, code bigint, count bigint"
        )
        .groupBy("language", "code")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_bundle_by_language, dimensions=dimensions),
            "language string, axis bigint, value double",
        )
        .groupBy("language", "axis")
        .agg(F.sum("value").alias("value"))
    )
    vectors = sums.groupBy("language").agg(
        F.expr("sort_array(collect_list((axis, value))).value AS sum")
    )
    collected = vectors.orderBy("language").limit(MAX_LANGUAGES + 1).toArrow()
    if len(collected) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language_column} has over {MAX_LANGUAGES} values, so they are hardly languages"
        )
    prototypes = (
        pc.list_flatten(collected["sum"]).to_numpy().reshape(len(collected), dimensions)
    )
    return LanguageModel(
        collected["language"].to_pylist(), _l2_normalize_rows(prototypes)
    )


def _classify(texts: pa.Array, model: LanguageModel) -> pa.Array:
    trigrams = _count_trigrams(texts, np.arange(len(texts)))
    profiles = _bundle_trigram_vectors(
        trigrams, len(texts), model.prototypes.shape[1], np.float32
    ).astype(np.float64)
    cosines = np.column_stack(
        [
            _l2_normalize_rows(profiles) @ model.prototypes.T,
            np.where(profiles.any(axis=1), -2, 2),
        ]
    )
    best_idx = cosines.argmax(axis=1)
    scores = np.where(
        best_idx < len(model.languages), cosines.max(axis=1).clip(0, 1).round(12), 0.0
    )
    return struct_array(
        language=pa.array([*model.languages, UNDETERMINED]).take(best_idx), score=scores
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict the ``language`` of the full text, with the cosine similarity to its prototype as ``score`` (0 to 1).

    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with a score of 0, as does every
    text if the model has no languages.
    """
    return map_texts(
        text,
        partial(_classify, model=model),
        "struct<language: string, score: double>",
        _TEXTS_AT_ONCE,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``language`` and ``score`` of every input row, including duplicates, without a shuffle."""
    predictions = docs.select(
        F.col(id_column).alias("id"),
        predict_language(text_column, model).alias("found"),
    )
    return predictions.select(F.col("id").alias(id_column), "found.*")
