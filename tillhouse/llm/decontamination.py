"""Detect benchmark contamination in a corpus, using Wu-Manber search for every word window of the benchmark items.

The corpus is only scanned, never shuffled. The search tables are broadcast, so a benchmark larger than ``SHARD_BYTES``
is split into shards of about that size, each of which costs one more scan.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import merge_spans
from tillhouse.llm.batches import (
    expand_ranges,
    list_array,
    map_texts,
    split_words,
    struct_array,
    sanitize_text,
)
from tillhouse.llm.removal import anti_join_keys
from tillhouse.llm.wu_manber import WuManber
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizes import materialize_for_size_stats
from tillhouse.sources.scratch import materialize

WINDOW = 10
SHARD_BYTES = 2**24

_SEARCH_RESULT_TYPE = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, item_ids: array<string>>"


def _distinct_windows(
    word_ids: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate windows, returning one start offset per distinct window and each input window's index among them.

    Windows are compared one word at a time to avoid holding a copy of each in memory.
    """
    inverse = np.zeros(len(starts), np.int64)
    for offset in range(length):
        inverse = np.unique(
            inverse << 32 | word_ids[starts + offset], return_inverse=True
        )[1]
    distinct_starts = np.empty(inverse.max() + 1, np.int64)
    distinct_starts[inverse] = starts
    return distinct_starts, inverse


class _BenchmarkIndex:
    """An inverted index from distinct word windows to benchmark items, with one searcher per window length."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = split_words(texts)
        self.vocabulary = words.values.unique()
        self.item_ids = item_ids.drop_null().unique().sort()
        word_ids = self._numbers(words.values)
        sizes = np.diff(words.bounds)
        row_to_item = pc.index_in(item_ids, self.item_ids).fill_null(-1).to_numpy()

        self.searchers = []
        postings = [np.empty(0, np.int64)]
        n_windows = 0
        for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            rows = np.flatnonzero(np.minimum(sizes, window) == length)
            range_idx, starts = expand_ranges(
                words.bounds[rows], words.bounds[rows + 1] - length + 1
            )
            pattern_starts, pattern_idx = _distinct_windows(word_ids, starts, length)
            self.searchers.append(
                (n_windows, WuManber(word_ids, pattern_starts, length))
            )
            item_idx = row_to_item[rows[range_idx]]
            postings.append(((n_windows + pattern_idx) << 32 | item_idx)[item_idx >= 0])
            n_windows += len(pattern_starts)
        self.held_windows, self.holders = np.array(
            np.divmod(np.unique(np.concatenate(postings)), 2**32), np.int32
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Map words to vocabulary ids. Out-of-vocabulary words all get the id ``len(self.vocabulary)``."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
            .astype(np.uint32)
        )

    def _items_found(
        self, text_idx: np.ndarray, window_ids: np.ndarray, n_rows: int
    ) -> pa.Array:
        text_idx, window_ids = np.divmod(np.unique(text_idx << 32 | window_ids), 2**32)
        ranges = (
            np.searchsorted(self.held_windows, window_ids.astype(np.int32), side)
            for side in ("left", "right")
        )
        match_idx, posting_idx = expand_ranges(*ranges)
        text_idx, item_idx = np.divmod(
            np.unique(text_idx[match_idx] << 32 | self.holders[posting_idx]), 2**32
        )
        return list_array(self.item_ids.take(item_idx), text_idx, n_rows)

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        word_ids = self._numbers(words.values)
        matches = [np.empty((3, 0), np.int64)]
        for window_offset, searcher in self.searchers:
            starts, pattern_idx = searcher.search(word_ids)
            matches.append(
                np.stack(
                    [starts, starts + searcher.length, window_offset + pattern_idx]
                )
            )
        matches = np.concatenate(matches, axis=1)
        matches = matches[:, words.text_of(matches[0]) == words.text_of(matches[1] - 1)]
        starts, ends, window_ids = matches[:, np.argsort(matches[0])]
        text_idx = words.text_of(starts)

        max_ends = np.maximum.accumulate(ends)
        is_new_span = (starts > np.roll(max_ends, 1)) | (
            np.diff(text_idx, prepend=-1) > 0
        )
        offsets = words.bounds[text_idx[is_new_span]]
        spans = struct_array(
            start=starts[is_new_span] - offsets,
            end=max_ends[np.roll(is_new_span, -1)] - offsets,
        )
        return struct_array(
            n_words=np.diff(words.bounds),
            spans=list_array(spans, text_idx[is_new_span], len(texts)),
            item_ids=self._items_found(text_idx, window_ids, len(texts)),
        )


def _search_shard(items: DataFrame, text_column: str, window: int) -> Column:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    return map_texts(
        text_column,
        _BenchmarkIndex(item_ids, texts, window).search,
        _SEARCH_RESULT_TYPE,
    )


def _build_shard_searches(
    benchmark: DataFrame, text_column: str, window: int, shard_bytes: int
) -> tuple[Column, Iterator[Column] | None]:
    """Return the search expression for the first benchmark shard, and a lazy iterator over the rest, if any."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    n_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes
        ),
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    searches = (
        _search_shard(items.filter(shard_id == i), text_column, window)
        for i in range(n_shards)
    )
    return next(searches), searches if n_shards > 1 else None


def _find_matches_by_text(
    docs: DataFrame, digest: Column, searches: Iterator[Column]
) -> DataFrame:
    """Run the searches and aggregate their matches by text digest. Only one search is held in memory at a time."""
    results = (
        docs.select(digest.alias("digest"), F.inline(F.array(search)))
        for search in searches
    )
    matches = reduce(
        DataFrame.union,
        (materialize(df.filter("size(spans) > 0").distinct()) for df in results),
    )
    aggregations = (
        F.flatten(F.collect_list(name)).alias(f"more_{name}")
        for name in ("spans", "item_ids")
    )
    return materialize_for_size_stats(matches.groupBy("digest").agg(*aggregations))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find where each input row, including duplicates, shares ``window`` consecutive words with a benchmark item.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are split on non-alphanumeric ASCII characters, and
    A-Z match case-insensitively. An item shorter than ``window`` counts as one window; without words it matches
    nothing. Items with a null id produce matches but are not listed, and duplicate ids are listed once.

    ``n_words``   Word count of the full text; 0 if it is null or empty.
    ``spans``     Matched [``start``, ``end``) ranges as zero-based word offsets, merged if overlapping or adjacent.
    ``n_hit``     Number of words covered by the spans.
    ``item_ids``  Ids of the matched items, sorted as strings.
    """
    first_search, other_searches = _build_shard_searches(
        benchmark, text_column, window, shard_bytes
    )
    digest = F.sha2(text_column, 256)
    result = docs.select(
        F.col(id_column).alias("id"),
        digest.alias("digest"),
        first_search.alias("found"),
    )
    result = result.select("id", "digest", "found.*")
    if other_searches:
        digests = docs.select(digest.alias("digest"))
        spans, item_ids = (
            F.concat(name, F.coalesce(f"more_{name}", F.array()))
            for name in ("spans", "item_ids")
        )
        result = lookup(
            result,
            _find_matches_by_text(docs, digest, other_searches),
            ["digest"],
            spread_by="id",
            keys_like=digests,
        )
        result = result.withColumns(
            {
                "spans": merge_spans(spans),
                "item_ids": F.sort_array(F.array_distinct(item_ids)),
            }
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return result.select(
        F.col("id").alias(id_column),
        "n_words",
        "spans",
        n_hit.alias("n_hit"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would match, preserving all columns. Null and empty texts are kept."""
    first_search, other_searches = _build_shard_searches(
        benchmark, text_column, window, shard_bytes
    )
    if other_searches:
        digest = F.sha2(docs[text_column], 256)
        docs = anti_join_keys(
            docs,
            digest,
            _find_matches_by_text(docs, digest, other_searches).select("digest"),
        )
    return docs.filter(F.size(first_search["spans"]) == 0)
