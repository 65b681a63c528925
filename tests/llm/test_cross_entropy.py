import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tests.support import create_df, get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.cross_entropy import (
    cross_entropy_difference,
    assign_blocks,
    pack_ngrams,
    unpack_ngrams,
)


def ids(spark, values):
    return create_df(spark, zip(values), "doc_id bigint")


def tokenize(text):
    return re.findall(
        rb"[a-z0-9\x80-\xFF]+|[!-/:-@\[-`{-~]+", (text or "").encode().lower()
    )


def brute_force_scores(texts, target_indices, order, prior_count):
    """Yield leave-one-out scores, rebuilding the target and background n-gram models for each text."""
    padded = [[None] * (order - 1) + tokenize(text) + [None] for text in texts]
    ngrams_by_doc = [
        [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]
        for tokens in padded
    ]
    vocab_size = len({token for tokens in padded for token in tokens})

    def mean_loss(doc_ngrams, train_ngrams, target_size):
        counts = Counter(
            ngram[-n:] for ngram in train_ngrams for n in range(1, order + 1)
        )
        context_counts = Counter(
            ngram[-n:-1] for ngram in train_ngrams for n in range(2, order + 1)
        )
        scale = target_size / max(len(train_ngrams), 1)
        loss = 0
        for ngram in doc_ngrams:
            prob = (counts[ngram[-1:]] * scale + 1) / (target_size + vocab_size)
            for n in range(2, order + 1):
                prob = (counts[ngram[-n:]] * scale + prior_count * prob) / (
                    context_counts[ngram[-n:-1]] * scale + prior_count
                )
            loss -= math.log2(prob) / len(doc_ngrams)
        return loss

    for doc_index, doc_ngrams in enumerate(ngrams_by_doc):
        target, background = (
            [ngram for i in indices if i != doc_index for ngram in ngrams_by_doc[i]]
            for indices in (target_indices, range(len(texts)))
        )
        losses = mean_loss(doc_ngrams, target, len(target)), mean_loss(
            doc_ngrams, background, len(target)
        )
        yield len(doc_ngrams), *losses, losses[0] - losses[1]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 2**20), (2, 2**20), (2, 200), (3, 900)]
)
def test_matches_brute_force_at_any_block_size(spark, order, block_bytes):
    texts = (
        [random_text(seed, seed, "abcdefgh"[: 3 + seed % 6]) for seed in range(60)]
        + EDGE_CASE_TEXTS
        + ["A, b...c?! a,b"]
    )
    target_ids = range(0, len(texts), 6)
    target_df = ids(spark, [*target_ids, 0, None, *range(1000, 1100)])
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        cross_entropy_difference(
            docs, target_df, order=order, prior_count=5, block_bytes=block_bytes
        )
    )
    assert np.allclose(
        [row[1:] for row in rows],
        list(brute_force_scores(texts, target_ids, order, 5)),
        atol=1e-5,
    )


def test_packed_ngrams_are_compressed_and_round_trip_in_any_order():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**63, 500_000, np.uint64))
    hashes[[0, -1]] = np.array([0, 2**64 - 1], np.uint64)
    offsets = np.array([0, 1, 1000, len(hashes)])
    packed = pack_ngrams(hashes, offsets)
    segments = np.split(hashes, offsets[1:-1])
    unpacked, new_offsets = unpack_ngrams(pa.chunked_array([packed[2:], packed[:2]]))
    assert np.array_equal(unpacked, np.concatenate([segments[2], *segments[:2]]))
    assert (
        new_offsets.tolist() == [0, 499_000, 499_001, 500_000]
        and packed.nbytes < 0.76 * hashes.nbytes
    )


def test_unlabelled_in_domain_texts_score_lowest(spark):
    topics = [[f"w{n}" for n in range(start, start + 150)] for start in (0, 75, 150)]
    docs = documents(
        spark, [random_text(seed, 120, topics[seed % 3]) for seed in range(300)]
    )
    rows = collect_sorted_by_id(
        cross_entropy_difference(docs, ids(spark, range(0, 150, 3)))
    )[150:]
    assert (
        max(row.score for row in rows[::3])
        < 0
        < min(row.score for row in rows[1::3] + rows[2::3])
    )


def test_handles_long_texts_null_ids_duplicate_rows_and_empty_tables(spark):
    rows = [(None, random_text(1, 600_000)), (1, "w1 w2"), (1, "w1 w2"), (None, None)]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    _, first, second, longest = (
        cross_entropy_difference(docs, ids(spark, [1])).orderBy("n_tokens").collect()
    )
    assert first == second and first.score < 0 and longest.n_tokens == 600_001
    assert {
        row.score
        for row in cross_entropy_difference(
            docs.filter("doc_id = 1"), ids(spark, [])
        ).collect()
    } == {0}
    assert cross_entropy_difference(docs.limit(0), ids(spark, [1])).count() == 0


@pytest.mark.parametrize("crowded_id", ["7L", "NULL"])
def test_blocks_stay_balanced_with_skewed_ids(spark, crowded_id):
    texts_df = spark.range(30_000).selectExpr(
        f"IF(id % 3 = 0, {crowded_id}, id) AS id", "'same' AS text"
    )
    rows = assign_blocks(texts_df, spark.range(7, 9), 20).collect()
    block_sizes = Counter(row.block for row in rows if row.text)
    assert (
        block_sizes.total() == 30_000 and max(block_sizes.values()) < 1.2 * 30_000 / 20
    )
    target_markers = [(row.id, row.block) for row in rows if row.text is None]
    assert sorted(target_markers) == sorted(
        {(row.id, row.block) for row in rows if row.text and row.id in (7, 8)}
    )


def test_ids_split_across_blocks_match_brute_force(spark, as_if_large):
    rows = [((None, 1, i)[i % 3], random_text(i % 7, 4, "abcd")) for i in range(210)]
    target_indices = [i for i, (doc_id, _) in enumerate(rows) if doc_id in (1, 5)]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    actual = cross_entropy_difference(
        docs, ids(spark, [1, 5]), prior_count=5, block_bytes=300
    ).collect()
    expected = zip(
        rows, brute_force_scores([text for _, text in rows], target_indices, 2, 5)
    )
    assert np.allclose(
        sorted((row.doc_id or 0, row.score) for row in actual),
        sorted((doc_id or 0, score) for (doc_id, _), (*_, score) in expected),
    )


def test_query_scores_every_document(spark):
    rows = collect_sorted_by_id(
        queries.quality_affinity(spark, get_sample_data_dir("sf0.01"))
    )
    assert [row.doc_id for row in rows] == list(range(1000))
    assert all(
        0 < row.target_bits < 30 and 0 < row.background_bits < 30 for row in rows
    )
