import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, read_sample_rows, with_conflicting_columns
from tests.support import create_df, get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.mixing import mix_sources, solve_exponent

SIZES = np.array([10, 100, 10_000])
ONE_EACH = np.ones(3, int)
DOCS_SCHEMA = "doc_id bigint, source string, text string"


def expected_weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 1500 + ["books"] * 200 + [None] * 40
    rows = [
        (doc_id, source, "w " * random.Random(doc_id).randint(0, 40))
        for doc_id, source in enumerate(sources)
    ]
    return with_conflicting_columns(
        create_df(spark, [*rows, (5000, "void", None), (5001, "void", "")], DOCS_SCHEMA)
    )


def test_exponent_meets_target_entropy():
    weights = expected_weights(solve_exponent(SIZES, ONE_EACH, 100, 1.25, 4))
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.25)
    assert solve_exponent(SIZES, ONE_EACH, 100, 0.01, 4) == 1


def test_epoch_limit_overrides_target_entropy():
    assert expected_weights(solve_exponent(SIZES, ONE_EACH, 10_000, 1.25, 4))[
        0
    ] * 10_000 / 10 == pytest.approx(4)
    with pytest.raises(ValueError, match="cannot fill"):
        solve_exponent(SIZES, ONE_EACH, 50_000, 1.25, 4)


def test_fills_budgets_with_evenly_interleaved_whole_blocks(docs):
    mixture = mix_sources(docs)
    rows = sorted(mixture.rows.collect(), key=lambda row: row.position)
    assert 0 < mixture.exponent < 1 and 0 <= rows[0].position and rows[-1].position <= 1
    assert mixture.rows.columns == [
        *docs.drop("block").columns,
        "epoch",
        "block",
        "position",
    ]
    assert mixture.sources.agg(
        F.sum("weight"), F.max("epochs")
    ).first() == pytest.approx((1, 4))
    for source in mixture.sources.collect():
        source_rows = [row for row in rows if row.source == source.source]
        assert (
            abs(sum(len(row.text.split()) for row in source_rows) - source.budget) <= 20
        )
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            math.floor(source.epochs),
            math.ceil(source.epochs),
        }
        assert (
            not source_rows
            or 0.3 < np.mean([row.position < 0.5 for row in source_rows]) < 0.7
        )

    book_block_sizes = Counter(
        (row.epoch, row.block) for row in rows if row.source == "books"
    )
    assert (
        sum(
            count < book_block_sizes[0, block]
            for (_, block), count in book_block_sizes.items()
        )
        <= 1
    )
    epoch0_blocks, epoch1_blocks = (
        [block for epoch, block in book_block_sizes if epoch == i] for i in (0, 1)
    )
    assert epoch0_blocks[: len(epoch1_blocks)] != epoch1_blocks


def test_sampling_depends_on_seed_but_not_on_query_plan(spark, docs, request):
    def collect_sample(df, seed):
        return sorted(
            mix_sources(df, budget=9000, seed=seed)
            .rows.select("doc_id", "epoch", "position")
            .collect()
        )

    expected = collect_sample(docs, 1)
    assert collect_sample(docs, 2) != expected
    request.getfixturevalue("as_if_large")
    assert collect_sample(docs.repartition(7), 1) == expected


def test_balanced_sources_keep_all_rows_including_edge_cases_and_duplicates(spark):
    long_text = random_text(1, 300_000)
    rows = [
        (1, "a", long_text),
        (1, "a", long_text),
        (None, "a", None),
        (2, "b", f"{long_text} {long_text}"),
        (None, "b", ""),
    ]
    mixed_rows = mix_sources(create_df(spark, rows, DOCS_SCHEMA)).rows.collect()
    assert Counter(row[:4] for row in mixed_rows) == Counter((*row, 0) for row in rows)


def test_handles_custom_token_counts_and_empty_tables(spark, docs):
    assert (
        mix_sources(
            docs.filter("source = 'web'"), budget=123, tokens=F.lit(1)
        ).rows.count()
        == 123
    )
    assert (
        mix_sources(docs.limit(0)).rows.count()
        == mix_sources(docs.filter("source = 'void'")).rows.count()
        == 0
    )


def test_query_rebalances_sources_within_same_budget(spark):
    words_before = Counter()
    words_after = Counter()
    weights = {}
    for doc in read_sample_rows("sf0.01", "documents"):
        words_before[doc["source"]] += len(doc["text"].split())
    rows = queries.source_mixture(spark, get_sample_data_dir("sf0.01")).collect()
    for row in rows:
        words_after[row.source] += row.n_words
        weights[row.source] = row.weight
    max_doc_words = max(row.n_words for row in rows)
    assert all(
        abs(words_after[source] - weights[source] * words_before.total())
        <= max_doc_words / 2
        for source in words_before
    )
    assert np.std(list(words_after.values())) < 0.6 * np.std(
        list(words_before.values())
    )
