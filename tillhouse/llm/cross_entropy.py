"""Score documents by cross-entropy difference (Moore and Lewis, 2010): how much better a model of the target texts
predicts them than a background model of the whole corpus.

The two n-gram models differ only in their training data. They have the same order and smoothing and share the full
corpus vocabulary. The background counts are scaled down to the target's size, so that smoothing affects both models
equally. Scoring is leave-one-out: a document's own n-grams are excluded from the counts.

The models grow with the corpus, so they are neither broadcast nor pruned. Documents are hash-partitioned into blocks
and n-grams into shards. Each block sends every shard its distinct n-grams with their counts, packed into one row.
The shard sums the counts and returns the totals in the same order. This avoids skew, as even the most frequent n-gram
costs only one entry per block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero
from tillhouse.llm.batches import (
    hash_strings,
    sizes_to_offsets,
    chunk_by_size,
    iter_text_slices,
    split_words,
    struct_array,
    sanitize_text,
)
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

ORDER = 2
MIN_BLOCK_BYTES = 2**23
_TEXT_BYTES_A_MESSAGE = 128
_TOKENS_AT_ONCE = 2**16
_REMEMBERED_WORDS = 2**19

# An id with more rows than this is treated as skewed and salted across several blocks.
ROWS_PER_ID = 64

# Dirichlet prior strength: the context count at which the observed counts and the lower-order model have equal weight.
PRIOR_COUNT = 200.0

# End-of-text token, also used to pad the context of a text's first tokens.
_BOUNDARY_HASH = np.uint64(1)

# The empty n-gram occurs once per token, so its count is a model's total token count. It sorts first.
_EMPTY_NGRAM_HASH = np.uint64(0)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LARGE, _TAIL_BYTES = 255, 5
_COUNTS_TYPE = "struct<small: binary, large: binary>"
_NGRAMS_TYPE = f"struct<steps: {_COUNTS_TYPE}, tails: binary>"
_REQUEST_SCHEMA = f"block int, shard int, grams {_NGRAMS_TYPE}, target {_COUNTS_TYPE}, background {_COUNTS_TYPE}"
_RESPONSE_SCHEMA = (
    f"block int, shard int, target {_COUNTS_TYPE}, background {_COUNTS_TYPE}"
)
_SCORES_SCHEMA = (
    "n_tokens bigint, target_bits double, background_bits double, score double"
)


class _Block(NamedTuple):
    """A block of tokenized documents, with their token counts in ``sizes``.

    The hash of the n-gram ending at token ``i`` is ``grams[places[n - 1, i]]``.
    """

    ids: pa.ChunkedArray
    is_target: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    places: np.ndarray


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes, with a boundary token after each text, and the token count per text."""
    tokens = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for chunk in iter_text_slices(texts):
        words = split_words(texts[chunk], with_punctuation=True)
        encoded = words.values.dictionary_encode()
        hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
        tokens.append(np.insert(hashes, words.bounds[1:], _BOUNDARY_HASH))
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(tokens), np.concatenate(sizes)


def _hash_ngrams(tokens: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token, for every n from 1 to ``order``."""
    ngrams = np.empty((order, len(tokens)), np.uint64)
    ngrams[0] = lagged = tokens
    for lag in range(1, order):
        lagged = np.roll(lagged, 1)
        lagged[sizes_to_offsets(sizes)[:-1]] = _BOUNDARY_HASH
        ngrams[lag] = (
            ngrams[lag - 1] ^ ngrams[lag - 1] >> np.uint64(29)
        ) * _HASH_MULTIPLIER + lagged
    return ngrams


def _dictionary_encode_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted dictionary of the distinct n-grams, including the empty n-gram, and each input's index in it.

    This uses half the memory of ``np.unique``.
    """
    sort_idx = np.argsort(ngrams, axis=None)
    sorted_ngrams = np.append(_EMPTY_NGRAM_HASH, ngrams.ravel()[sort_idx])
    is_new = sorted_ngrams[1:] != sorted_ngrams[:-1]
    ngram_idx = np.empty(ngrams.size, np.int32)
    ngram_idx[sort_idx] = np.cumsum(is_new, dtype=np.int32)
    return sorted_ngrams[np.append(True, is_new)], ngram_idx.reshape(ngrams.shape)


def _read_block(rows: pa.Table, order: int) -> _Block:
    """Tokenize and encode a block's documents. Rows with a null text only mark their id as part of the target."""
    docs = rows.filter(rows["text"].is_valid())
    target_ids = rows["id"].filter(rows["text"].is_null())
    tokens, sizes = _hash_tokens(docs["text"].combine_chunks())
    is_target = pc.is_in(docs["id"], target_ids.combine_chunks()).to_numpy()
    return _Block(
        docs["id"],
        is_target,
        sizes,
        *_dictionary_encode_ngrams(_hash_ngrams(tokens, sizes, order)),
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment between consecutive offsets as one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack counts into one byte each, as nearly all fit. Larger ones get a sentinel and are stored separately."""
    large_idx = np.flatnonzero(counts >= _LARGE)
    small = np.minimum(counts, _LARGE).astype(np.uint8)
    packed_large = _pack(
        counts[large_idx].astype(np.int64), np.searchsorted(large_idx, offsets)
    )
    return struct_array(small=_pack(small, offsets), large=packed_large)


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    small, large = packed.flatten()
    counts = _unpack(small, np.uint8).astype(np.int64)
    counts[counts == _LARGE] = _unpack(large, np.int64)
    return counts


def _low_bytes(ngrams: np.ndarray) -> np.ndarray:
    """Return a view of each hash's low-order bytes."""
    return ngrams.view(np.uint8).reshape(-1, 8)[:, :_TAIL_BYTES]


def pack_ngrams(ngrams: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack sorted hashes, delta-encoding the high-order bytes because consecutive hashes are close together."""
    prefixes = (ngrams >> np.uint64(8 * _TAIL_BYTES)).astype(np.int32)
    deltas = np.diff(prefixes, prepend=np.int32(0))
    deltas[offsets[:-1]] = prefixes[offsets[:-1]]
    return struct_array(
        steps=_pack_counts(deltas, offsets),
        tails=_pack(_low_bytes(ngrams).ravel(), offsets * _TAIL_BYTES),
    )


def unpack_ngrams(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed segments into a flat array of hashes and the segment offsets."""
    deltas, tails = packed.flatten()
    offsets = sizes_to_offsets(pc.binary_length(tails).to_numpy() // _TAIL_BYTES)
    delta_sums = sizes_to_offsets(_unpack_counts(deltas)).view(np.uint64)
    ngrams = (
        delta_sums[1:] - np.repeat(delta_sums[offsets[:-1]], np.diff(offsets))
    ) << np.uint64(8 * _TAIL_BYTES)
    _low_bytes(ngrams)[:] = _unpack(tails, np.uint8).reshape(-1, _TAIL_BYTES)
    return ngrams, offsets


def _build_shard_requests(rows: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Pack a block's n-gram counts into one request per shard.

    Shards are range-partitioned by hash, so the n-grams stay sorted when read in shard order.
    """
    _, is_target, sizes, ngrams, ngram_idx = _read_block(rows, order)
    shard_ids, starts = np.unique(
        (ngrams >> np.uint64(32)).astype(np.int64) * n_shards >> 32, return_index=True
    )
    offsets = np.append(starts, len(ngrams))

    def count_and_pack(indices: np.ndarray) -> pa.Array:
        counts = np.bincount(indices.ravel(), minlength=len(ngrams))
        counts[0] = indices.shape[1]
        return _pack_counts(counts, offsets)

    partition_keys = {
        "block": pa.repeat(rows["block"][0], len(shard_ids)),
        "shard": shard_ids.astype(np.int32),
    }
    counts = {
        "target": count_and_pack(ngram_idx[:, np.repeat(is_target, sizes)]),
        "background": count_and_pack(ngram_idx),
    }
    return pa.table({**partition_keys, "grams": pack_ngrams(ngrams, offsets), **counts})


def _build_shard_responses(messages: pa.Table) -> pa.Table:
    """Replace the counts in a shard's requests with the totals across all blocks, and drop the n-grams."""
    ngrams, offsets = unpack_ngrams(messages["grams"])
    ngram_idx = _dictionary_encode_ngrams(ngrams)[1]
    totals = {
        name: _pack_counts(
            np.bincount(ngram_idx, _unpack_counts(messages[name]))[ngram_idx], offsets
        )
        for name in ("target", "background")
    }
    return pa.table({"block": messages["block"], "shard": messages["shard"], **totals})


def _compute_token_losses(
    counts: np.ndarray, normalizer: np.ndarray, sizes: np.ndarray, prior: float
) -> np.ndarray:
    """Compute each token's loss in bits from the counts of the n-grams ending at it, lowest order first.

    Unigrams use add-one smoothing, and each higher-order model uses the previous order as its Dirichlet prior.
    """
    offsets = sizes_to_offsets(sizes)
    probabilities = (counts[0] + 1) / normalizer
    for lower_order, higher_order in zip(counts, counts[1:]):
        context_counts = np.roll(lower_order, 1)
        context_counts[offsets[:-1]] = counts[0][offsets[1:] - 1]
        probabilities = (higher_order + prior * probabilities) / (
            context_counts + prior
        )
    return -np.log2(probabilities)


def _count_within_document(ngram_idx: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Count how often the n-gram at each token occurs within the same document."""
    _, inverse, counts = np.unique(
        doc_idx << 32 | ngram_idx, return_inverse=True, return_counts=True
    )
    return counts[inverse].reshape(ngram_idx.shape)


def _compute_mean_losses(
    ngram_idx: np.ndarray,
    sizes: np.ndarray,
    is_target: np.ndarray,
    models: list,
    vocab_size: int,
    prior: float,
) -> np.ndarray:
    """Compute each document's mean leave-one-out loss under the target and background models."""
    doc_idx = np.repeat(np.arange(len(sizes)), sizes)
    doc_counts = _count_within_document(ngram_idx, doc_idx)
    target_size = models[0][0] - sizes * is_target

    def mean_loss(totals: np.ndarray, is_member: np.ndarray) -> np.ndarray:
        scale = target_size / np.maximum(totals[0] - sizes * is_member, 1)
        counts = (totals[ngram_idx] - doc_counts * is_member[doc_idx]) * scale[doc_idx]
        return (
            np.bincount(
                doc_idx,
                _compute_token_losses(
                    counts, (target_size + vocab_size)[doc_idx], sizes, prior
                ),
            )
            / sizes
        )

    return np.stack(
        [mean_loss(models[0], is_target), mean_loss(models[1], np.ones_like(is_target))]
    )


def _score_block(
    rows: pa.Table, responses: pa.Table, order: int, vocab_size: int, prior: float
) -> pa.Table:
    ids, is_target, sizes, _, ngram_idx = _read_block(rows, order)
    models = [
        _unpack_counts(responses.sort_by("shard")[name])
        for name in ("target", "background")
    ]
    offsets = sizes_to_offsets(sizes)
    losses = np.empty((2, len(ids)))
    for chunk in chunk_by_size(sizes, _TOKENS_AT_ONCE):
        indices = ngram_idx[:, offsets[chunk.start] : offsets[chunk.stop]]
        losses[:, chunk] = _compute_mean_losses(
            indices, sizes[chunk], is_target[chunk], models, vocab_size, prior
        )
    columns = [ids, sizes, *losses, losses[0] - losses[1]]
    return pa.table(
        columns, ["id", "n_tokens", "target_bits", "background_bits", "score"]
    )


def _emit_distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's word hashes, deduplicated against a bounded per-task cache.

    A leading boundary token row carries the batch's size in bytes.
    """
    seen = np.empty(0, np.uint64)
    for batch in batches:
        new_words = np.setdiff1d(
            pc.unique(_hash_tokens(batch["text"])[0]).to_numpy(),
            seen,
            assume_unique=True,
        )
        seen = np.append(seen, new_words)[:_REMEMBERED_WORDS]
        words = np.append(_BOUNDARY_HASH, new_words).view(np.int64)
        yield pa.record_batch(
            {"word": words, "bytes": np.pad([batch.nbytes], (0, len(new_words)))}
        )


def assign_blocks(texts: DataFrame, markers: DataFrame, n_blocks: int) -> DataFrame:
    """Assign texts and target markers to blocks, returning ``id``, ``text`` and ``block``.

    Markers have a null text and are replicated to every block that contains their id. The assignment is stable, so a
    retried task reads the same rows and therefore requests and scores the same n-grams.
    """
    rows = texts.unionByName(markers, allowMissingColumns=True).withColumn(
        "part", F.lit(0)
    )
    n_salts = F.least(F.ceil(F.count("*") / ROWS_PER_ID), F.lit(n_blocks))
    skewed_ids = texts.groupBy("id").agg(n_salts.alias("parts")).filter("parts > 1")
    if not skewed_ids.isEmpty():
        rows = lookup(
            rows,
            materialize(skewed_ids),
            ["id"],
            spread_by="text",
            null_matches_null=True,
        )
        # Only a random salt can separate identical rows, so materialize it before anything depends on it.
        salts = F.expr(
            "IF(text IS NULL, sequence(0L, parts - 1), array(floor(chance * parts)))"
        )
        salted = (
            rows.filter("parts IS NOT NULL")
            .withColumn("chance", F.rand(0))
            .withColumn("part", F.explode(salts))
        )
        rows = rows.filter("parts IS NULL").unionByName(
            materialize(salted.drop("chance"))
        )
    return rows.selectExpr(
        "id",
        "text",
        f"int((pmod(xxhash64(id), {n_blocks}) + part) % {n_blocks}) AS block",
    )


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = ORDER,
    prior_count: float = PRIOR_COUNT,
    block_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every row, including duplicates, against the rows whose id is in ``target_ids``. Scans ``docs`` repeatedly.

    ``n_tokens``         Token count of the full text, including the end-of-text token; 1 for a null or empty text.
    ``target_bits``      Mean loss per token under the target model.
    ``background_bits``  Mean loss per token under the model of all rows.
    ``score``            Their difference. Lower means more similar to the target; 0 if the target is empty.

    Null, unknown and duplicate target ids are ignored. A run of ASCII punctuation is a separate token, and A-Z
    are lower-cased. Tokens and n-grams are identified by 64-bit hashes.

    Unless ``block_bytes`` is given, block size grows with the square root of the corpus size to avoid tiny shuffle
    messages, from 8 MB up to about 110 MB at 100 TB. A task needs about 15 times the block size in memory. Scores do
    not depend on the partitioning.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    words = texts.select("text").mapInArrow(
        _emit_distinct_words, "word bigint, bytes bigint"
    )
    vocab_size, corpus_bytes = words.agg(
        F.count_distinct("word"), null_to_zero(F.sum("bytes"))
    ).first()
    block_bytes = block_bytes or max(
        MIN_BLOCK_BYTES, math.sqrt(corpus_bytes * _TEXT_BYTES_A_MESSAGE)
    )
    n_blocks = max(
        math.ceil(corpus_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def repartition_and_group(df: DataFrame, partition_column: str) -> GroupedData:
        return df.repartitionById(n_blocks, partition_column).groupBy(partition_column)

    id_type = texts.schema["id"].dataType
    markers = (
        target_ids.select(F.col(id_column).cast(id_type).alias("id"))
        .dropna()
        .distinct()
    )
    by_block = repartition_and_group(assign_blocks(texts, markers, n_blocks), "block")
    requests = by_block.applyInArrow(
        lambda rows: _build_shard_requests(rows, order, n_blocks), _REQUEST_SCHEMA
    )
    responses = repartition_and_group(requests, "shard").applyInArrow(
        _build_shard_responses, _RESPONSE_SCHEMA
    )
    scores = by_block.cogroup(repartition_and_group(responses, "block")).applyInArrow(
        lambda rows, totals: _score_block(rows, totals, order, vocab_size, prior_count),
        f"id {id_type.simpleString()}, {_SCORES_SCHEMA}",
    )
    return scores.withColumnRenamed("id", id_column)
