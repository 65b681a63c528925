import os
import random
from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tillhouse.llm.token_ledger import TokenLedger, count_tokens
from tillhouse.llm.tokenizers import Tokenizer
from tillhouse.sources.stored_table import StoredTable


def counts(spark, rows):
    schema = (
        "doc_id bigint, tokenizer string, source string, lang string, tokens bigint"
    )
    return with_conflicting_columns(create_df(spark, rows, schema))


def create_deletes_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, tokenizer string")


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def test_token_counts_match_reference_tokenizer(spark):
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    reference.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  <|endoftext|>\n\n 2024!",
        random_text(1, 100_000),
        "\n" * 1_100_000 + "é \x1c 数's",
    ]
    tokenizer = Tokenizer(spark)
    docs = documents(spark, texts).withColumns(
        {"source": F.lit("web"), "lang": F.lit("en")}
    )
    expected = [len(reference.encode(text or "")) for text in texts]
    assert [
        row.tokens for row in collect_sorted_by_id(count_tokens(docs, tokenizer))
    ] == expected
    assert tokenizer.version != Tokenizer(spark, pieces=r"\s+|\S+").version


def test_incremental_totals_match_full_recount_after_each_batch(spark, ledger):
    rng, state = random.Random(0), {}
    keys = [
        (doc_id, version) for doc_id in [None, *range(15)] for version in ("v1", None)
    ]
    for batch_id in (5, 2, 3, 9):
        deleted_keys = rng.sample(keys, 8)
        upserts = {
            key: (rng.choice(["a", None]), rng.choice(["en", "de"]), rng.randrange(4))
            for key in rng.sample(keys, 14)
        }
        assert ledger.commit(
            batch_id,
            counts(spark, [key + values for key, values in upserts.items()]),
            create_deletes_df(spark, deleted_keys),
        )
        state = {
            key: values for key, values in state.items() if key not in deleted_keys
        } | upserts
        doc_counts, token_totals = Counter(), Counter()
        for (_, version), (source, lang, tokens) in state.items():
            doc_counts[source, lang, version] += 1
            token_totals[source, lang, version] += tokens
        assert_rows_equal(
            ledger.totals(),
            [
                (*group, count, token_totals[group])
                for group, count in doc_counts.items()
            ],
        )
        if batch_id == 3:
            ledger.compact()
    assert not any(
        ledger.commit(batch_id, deletes=create_deletes_df(spark, keys))
        for batch_id in (2, 3, 5, 9)
    )
    assert_rows_equal(ledger.counts(), [key + values for key, values in state.items()])


@pytest.mark.parametrize("stopped_at", ["journal", "totals"])
def test_interrupted_commit_can_be_retried(spark, ledger, monkeypatch, stopped_at):
    original_publish = StoredTable.publish

    def failing_publish(table, commit):
        if table.path.endswith(stopped_at):
            raise InterruptedError
        original_publish(table, commit)

    ledger.commit(1, counts(spark, [(1, "v", "a", "en", 10)]))
    batch = counts(spark, [(1, "v", "a", "en", 7), (2, "v", "a", "en", 5)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "publish", failing_publish)
        ledger.commit(2, batch)
    assert_rows_equal(ledger.totals(), [("a", "en", "v", 1, 10)])
    ledger.commit(2, batch)
    assert_rows_equal(ledger.totals(), [("a", "en", "v", 2, 12)])


def test_empty_batches_and_duplicate_rows(spark, ledger):
    ledger.commit(1, counts(spark, []))
    assert ledger.totals().count() == 0
    ledger.commit(
        2,
        counts(
            spark,
            [(1, "v", "a", "en", 3)] * 2
            + [(1, "v", "b", "en", 2), (2, "v", "a", "en", None)],
        ),
    )
    ledger.commit(3, deletes=create_deletes_df(spark, []))
    assert_rows_equal(ledger.totals(), [("a", "en", "v", 2, 3)])
