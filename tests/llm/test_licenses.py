import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.license_rules import RULES, Rule
from tillhouse.llm.licenses import scan_licenses

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "GNU Lesser General Public License": ["lgpl"],
    "the GNU Affero General Public License v3": ["agpl-3.0"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License,"
    " or (at your option) any later version.": ["gpl-2.0-or-later"],
    "It is compatible with the GNU General Public License.": ["gpl-compatible"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-llvm-exception"
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "CC BY-NC 4.0, or CC BY-SA": ["cc-by-nc", "cc-by-sa"],
    "© 2020. TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Please submit license plates to the Apache county office.": [],
    "Er kam mit dem Zug.": [],
}


def brute_force_matches(text, rules=RULES):
    """Return (matches, detections) by applying every rule without a prefilter and resolving overlaps pairwise."""
    cleaned_text = " " + b" ".join(words_of((text or "").lower())).decode()
    matches = sorted(
        (
            cleaned_text.count(" ", 0, m.start()),
            cleaned_text.count(" ", 0, m.end()),
            rule.priority,
            rule_index,
            rule.label,
        )
        for rule_index, rule in enumerate(rules)
        for m in re.finditer(
            " (?:" + rule.pattern.replace(r"\w", "[^ ]") + ")(?![^ ])", cleaned_text
        )
    )

    def suppresses(other, match):
        if other[2] != match[2]:
            return other[2] > match[2] and other[0] < match[1] and match[0] < other[1]
        return (
            other[0] <= match[0]
            and match[1] <= other[1]
            and (other[:2] != match[:2] or other[3] < match[3])
        )

    return matches, [
        match
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    ]


def assert_matches_brute_force(spark, texts, rules=RULES):
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts), rules))
    for row, text in zip(rows, texts, strict=True):
        assert (row.n_words, row.matches, row.detections) == (
            len(words_of(text)),
            *brute_force_matches(text, rules),
        ), text
    return rows


def test_assigns_most_specific_label_to_notices(spark):
    rows = assert_matches_brute_force(spark, list(NOTICES))
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)


def test_every_rule_matches_without_prefilter_false_negatives(spark):
    fast_settings = settings(phases=[Phase.generate], database=None, derandomize=True)
    patterns = (rule.pattern.replace(r"\w+", "word") for rule in RULES)
    examples = [
        find(st.from_regex(pattern, fullmatch=True), bool, settings=fast_settings)
        for pattern in patterns
    ]
    rows = assert_matches_brute_force(spark, [*examples, " ".join(examples)])
    assert len(set(RULES)) > 250
    assert all(
        rule_index in [match.rule for match in row.matches]
        for rule_index, row in enumerate(rows[:-1])
    )


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    rules = [
        Rule("inner", 1, "b", "b"),
        Rule("outer", 1, "b", "a b c"),
        Rule("twin", 1, "b", "a b c"),
    ]
    rules += [Rule("beside", 1, "d", "c d"), Rule("urgent", 2, "e", "d e")]
    rows = assert_matches_brute_force(
        spark, ["a b c", "a b c d", "a b c d e", "b x b"], rules
    )
    assert [row.labels for row in rows] == [
        ["outer"],
        ["beside", "outer"],
        ["outer", "urgent"],
        ["inner"],
    ]


def test_handles_edge_case_texts_duplicate_rows_and_empty_tables(spark):
    assert not any(
        row.matches or row.score
        for row in assert_matches_brute_force(spark, EDGE_CASE_TEXTS)
    )
    docs = documents(spark, ["mit license"])
    assert [row.labels for row in scan_licenses(docs.union(docs)).collect()] == [
        ["mit"]
    ] * 2
    assert scan_licenses(documents(spark, [])).count() == 0


def test_scans_long_text_without_truncation(spark):
    (row,) = scan_licenses(
        documents(spark, [random_text(1, 100_000) + " under the MIT license" * 20_000])
    ).collect()
    assert (row.n_words, len(row.detections), row.detections[-1].end) == (
        180_000,
        20_000,
        180_000,
    )


def test_query_counts_core_phrases_without_python_udfs_or_shuffle(spark):
    result = queries.license_scan(spark, get_sample_data_dir("sf0.01"))
    phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    for row, doc in zip(
        collect_sorted_by_id(result),
        read_sample_rows("sf0.01", "documents"),
        strict=True,
    ):
        words = words_of(doc["text"])
        matches = [
            (start, label)
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            first_start,
            last_start,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
