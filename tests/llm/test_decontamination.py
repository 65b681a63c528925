import hashlib
import pickle
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.wu_manber import WuManber


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


def build_searcher(patterns):
    n_patterns, length = patterns.shape
    return WuManber(patterns.ravel(), np.arange(n_patterns) * length, length)


def brute_force_contamination(texts, items, ngram_size=10):
    """Yield the word count, contaminated word positions and matching benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size, 0) + bool(words)):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        ngrams = (
            (i, tuple(words[i : i + length]))
            for length in lengths
            for i in range(len(words) - length + 1)
        )
        matches = [(i, ngram) for i, ngram in ngrams if ngram in ngram_index]
        item_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in ngram_index[ngram]
            if item_id is not None
        }
        yield len(words), sorted(
            {i + offset for i, ngram in matches for offset in range(len(ngram))}
        ), sorted(item_ids)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_search_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    words = rng.integers(0, 3, 5000, np.uint32)
    patterns = np.unique(rng.integers(0, 3, (200, length), np.uint32), axis=0)
    match_mask = (
        np.lib.stride_tricks.sliding_window_view(words, length)[:, None] == patterns
    ).all(axis=2)
    assert sorted(zip(*build_searcher(patterns).search(words))) == list(
        zip(*np.nonzero(match_mask))
    )
    assert not build_searcher(patterns).search(words[: length - 1])[0].size


def test_shift_table_prunes_most_positions():
    rng = np.random.default_rng(0)
    searcher = build_searcher(rng.integers(0, 1000, (5000, 10), np.uint32))
    assert searcher.shifts.mean() > 7
    assert len(searcher.candidates(rng.integers(0, 1000, 100_000, np.uint32))) < 200


def test_overlapping_patterns_share_memory():
    words = np.random.default_rng(0).integers(0, 1000, 100_000, np.uint32)
    searcher = WuManber(words, np.arange(len(words) - 9), 10)
    assert len(pickle.dumps(searcher)) < 50 * len(words) and searcher.shifts.mean() > 7
    assert sorted(zip(*searcher.search(words[500:512]))) == [
        (0, 500),
        (1, 501),
        (2, 502),
    ]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 150])
def test_matches_brute_force_at_any_shard_size(spark, as_if_large, shard_bytes):
    vocabulary = ["A", "b,", "É", "c-"]
    items = [
        (seed % 11, random_text(seed, 4 + seed % 6, vocabulary)) for seed in range(25)
    ]
    items += [
        (None, "one TWO"),
        (30, None),
        (31, "..."),
        (32, "x"),
        (32, "x"),
        (33, "two one"),
    ]
    texts = [
        random_text(seed, seed, vocabulary) for seed in range(100)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, texts)
    benchmark = create_benchmark_df(spark, items)
    expected = list(brute_force_contamination(texts, items, 6))
    rows = collect_sorted_by_id(
        find_contamination(docs.union(docs), benchmark, 6, shard_bytes)
    )
    assert rows[::2] == rows[1::2]
    for row, (n_words, hit_positions, item_ids) in zip(
        rows[::2], expected, strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            position for span in row.spans for position in range(*span)
        ] == hit_positions
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
    clean_rows = [
        row
        for row, (_, hit_positions, _) in zip(collect_sorted_by_id(docs), expected)
        if not hit_positions
    ]
    assert (
        collect_sorted_by_id(drop_contaminated(docs, benchmark, 6, shard_bytes))
        == clean_rows
    )


def test_detects_contamination_at_end_of_long_text(spark):
    item_text = random_text(1, 12)
    docs = documents(spark, [f"{random_text(2, 700_000)} {item_text}"])
    (row,) = find_contamination(
        docs, create_benchmark_df(spark, [(7, item_text)])
    ).collect()
    assert row[1:] == (700_012, [(700_000, 700_012)], 12, ["7"])


def test_handles_empty_tables(spark):
    docs = documents(spark, ["a b", None])
    benchmark = create_benchmark_df(spark, [(1, "a b")])
    assert [
        row[1:]
        for row in collect_sorted_by_id(find_contamination(docs, benchmark.limit(0)))
    ] == [(2, [], 0, []), (0, [], 0, [])]
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_query_matches_brute_force(spark):
    texts = [doc["text"] for doc in read_sample_rows("sf0.01", "documents")]
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_rows("sf0.01", "benchmark")
    ]
    expected = [
        (
            n_words,
            len(hit_positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for n_words, hit_positions, ids in brute_force_contamination(texts, items)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(
            queries.benchmark_overlaps(spark, get_sample_data_dir("sf0.01"))
        )
    ] == expected
    assert any(row[-1] for row in expected)
