"""Tests for secret scanning and redaction. All credentials are fake: handwritten or generated with a seeded RNG."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
)
from tests.support import create_df, get_sample_data_dir, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.secrets import AllowList, peak_entropy, redact_secrets, scan_secrets

BASE64 = string.ascii_letters + string.digits + "+/"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def random_string(seed, length, alphabet=BASE64):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def expected_signature_spans(text, whole_matches=False):
    spans = (
        (match.start(0 if whole_matches else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def collect_secret_spans(spark, texts, **scan_options):
    return [
        [span[:3] for span in row.spans]
        for row in collect_sorted_by_id(
            scan_secrets(documents(spark, texts), **scan_options)
        )
    ]


def test_signature_spans_match_reference_regexes(spark):
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "Secret",
        ":",
        "=",
        " ",
        "'",
        '"',
        "abc",
        "0123456789abcdef",
        "AKIA",
    ]
    fragments += ["ZZZZZZZZ", "😀", "é", "\n", "token:token:abcdef"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(300)
    ] + EDGE_CASE_TEXTS
    for spans, text in zip(collect_secret_spans(spark, texts), texts, strict=True):
        assert [
            span for span in spans if not span[0].startswith("entropy")
        ] == expected_signature_spans(text), text


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / 24 * math.log2(count / 24) for count in Counter(window).values()
        )

    values = [random_string(n, 20 + n, BASE64[: 2 + n]) for n in range(62)] + [
        "a" * 50,
        "a" * 99 + BASE64 + "b" * 99,
        "",
    ]
    rows = collect_sorted_by_id(
        documents(spark, values).select(
            "doc_id", peak_entropy(F.col("text"), BASE64, 24)
        )
    )
    expected = [
        max((entropy(value[i : i + 24]) for i in range(len(value) - 23)), default=0)
        for value in values
    ]
    assert [row[1] for row in rows] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [BASE64, "0123456789ABCDEF", string.ascii_uppercase + "234567", BASE64[26:62]],
)
def test_detects_random_keys_as_single_spans(spark, alphabet):
    spans_by_doc = collect_secret_spans(
        spark,
        [f"é use {random_string(seed, 48, alphabet)} here" for seed in range(100)],
    )
    assert (
        sum([span[1:] for span in spans] == [(6, 54)] for spans in spans_by_doc) >= 95
    )


def test_benign_strings_are_not_flagged(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "AbstractSingletonProxyFactoryBean2",
        "see org/wiki/2021/How-To-Fix-Your-WiFi-QUICKLY-by-Jove",
        "123E4567-E89B-42D3-A456-426614174000",
        "A1" * 30,
    ]
    assert collect_secret_spans(spark, texts) == [[]] * len(texts)


def test_allow_list_suppresses_entropy_matches_but_not_signatures(spark):
    key = random_string(1, 48)
    texts = [
        f'integrity="sha384-{key}"',
        f"data:image/png;base64,{key}",
        f"{key}EXAMPLE",
        f"token={key}EXAMPLE",
    ]
    assert collect_secret_spans(spark, texts) == [[], [], [], [("assign", 6, 61)]]
    assert all(collect_secret_spans(spark, texts, allow_list=AllowList()))


def test_redaction_replaces_only_merged_spans(spark):
    secret = random_string(2, 40, "0123456789abcdef")
    docs = documents(
        spark,
        [f'😀 token = "{secret}" and {random_string(1, 48)}', secret, *EDGE_CASE_TEXTS],
    )
    docs = docs.withColumn("n_chars", F.lit(None).cast("bigint"))
    redacted_df = redact_secrets(docs, length_column="n_chars")
    rows = collect_sorted_by_id(redacted_df)
    assert redacted_df.dtypes == docs.dtypes
    assert [(row.text, row.n_chars) for row in rows[:2]] == [
        ('😀 token = "[SECRET]" and [SECRET]', 33),
        ("[SECRET]", 8),
    ]
    assert rows[2:] == collect_sorted_by_id(docs)[2:]
    assert not any(row.spans for row in scan_secrets(redacted_df).collect())


def test_handles_long_text_with_many_secrets(spark):
    text = "ü passwd=made.up " * 30_000 + random_string(
        3, 20_000, string.ascii_uppercase + string.digits
    )
    (spans,) = collect_secret_spans(spark, [text])
    assert spans == [
        *expected_signature_spans(text),
        ("entropy_upper", 510_000, 530_000),
    ]
    assert (
        redact_secrets(documents(spark, [text])).first().text
        == "ü passwd=[SECRET] " * 30_000 + "[SECRET]"
    )


def test_detects_high_entropy_substring_at_any_offset_in_long_token(spark):
    texts = [
        "A" * offset + "B1C2D3E4F5G6H7I8J" + "A" * 1500 for offset in range(1000, 1030)
    ]
    assert collect_secret_spans(spark, texts) == [
        [("entropy_upper", 0, len(text))] for text in texts
    ]


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark):
    docs = create_df(
        spark, [(None, "secret: made.up")] * 2, "doc_id bigint, text string"
    )
    assert collect_tuples(scan_secrets(docs)) == [(None, [("assign", 8, 15, None)])] * 2
    assert (
        scan_secrets(docs.limit(0)).count()
        == redact_secrets(docs.limit(0)).count()
        == 0
    )


def test_query_hashes_signature_spans_without_python_udfs_or_shuffle(spark):
    result = queries.secret_scan(spark, get_sample_data_dir("sf0.01"))
    for row, doc in zip(
        collect_sorted_by_id(result),
        read_sample_rows("sf0.01", "documents"),
        strict=True,
    ):
        spans = expected_signature_spans(doc["text"], whole_matches=True)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        assert row[1:] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )


def test_query_starts_assignment_spans_at_keyword_and_filters_by_value_length(
    spark, tmp_path
):
    texts = ['😀 Token = "' + "ab12" * 6, "password: short", "x api_key=made.up", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 0, 1, "assign:2:35,hex:11:35"),
        (0, 0, 0, ""),
        (1, 0, 0, "assign:2:17"),
        (0, 0, 0, ""),
    ]
    for row, (*counts, formatted_spans) in zip(
        collect_sorted_by_id(queries.secret_scan(spark, str(tmp_path))),
        expected,
        strict=True,
    ):
        assert row[1:] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )


def test_whole_match_spans_match_reference_regexes(spark):
    fragments = [
        "token",
        "toKen",
        "ApiKey",
        "passwd",
        ":",
        "=",
        " ",
        "'",
        '"',
        "abc",
        "0123456789abcdef",
        "AKIA",
    ]
    fragments += [
        "ZZZZZZZZ",
        "😀",
        "é",
        "\r\n",
        "\t",
        "\0",
        "\x85",
        "﻿",
        "￿",
        "İ",
        "secret=",
        "+/_.-",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=80)) for seed in range(500)
    ] + EDGE_CASE_TEXTS
    for spans, text in zip(
        collect_secret_spans(spark, texts, whole_matches=True), texts, strict=True
    ):
        signature_spans = [span for span in spans if not span[0].startswith("entropy")]
        assert signature_spans == expected_signature_spans(
            text, whole_matches=True
        ), text
