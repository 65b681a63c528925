"""Detect license notices with ordered signature rules, using built-in functions in a single pass with no shuffle.

Rules are prefiltered by keyword, so only those whose keyword occurs in the text are evaluated. Overlapping
matches are then resolved, so that "GNU Lesser General Public License" is not also reported as the GPL.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import typed_literal, let
from tillhouse.llm.license_rules import CONFIDENCE, RULES, Rule

# Matches a word in lowercased text. The equivalent negated character class is over 20x slower in Java.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]++"

_MATCHES_TYPE = (
    "array<struct<start: bigint, end: bigint, priority: int, rule: int, label: string>>"
)


def _tag_word_positions(words: Column) -> Column:
    """Join words with their positions, as in `` mit:0 license:1``, since Spark does not return match offsets."""
    return F.array_join(
        F.transform(words, lambda word, i: F.concat(F.lit(" "), word, F.lit(":"), i)),
        "",
    )


def _to_position_tagged_pattern(pattern: str) -> str:
    return (
        " (?:" + pattern.replace(" ", r"(?::\d+ )").replace(r"\w", "[^ :]") + r"):\d+"
    )


def _prefilter_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules whose keyword occurs in ``words``."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            rule._asdict()
            | {"rule": rule_index, "pattern": _to_position_tagged_pattern(rule.pattern)}
        )
    rule_map = typed_literal(
        rules_by_keyword,
        "map<string, array<struct<rule: int, label: string, priority: int, pattern: string>>>",
    )
    return F.flatten(
        F.transform(
            F.array_intersect(words, F.map_keys(rule_map)),
            lambda keyword: rule_map[keyword],
        )
    )


def _find_rule_matches(rule: Column, tagged_text: Column) -> Column:
    def parse_match(match: Column) -> Column:
        first, last = (
            F.substring_index(word, ":", -1)
            for word in (F.substring_index(match, " ", 2), match)
        )
        return F.struct(
            first.cast("bigint"),
            last.cast("bigint") + 1,
            rule["priority"],
            rule["rule"],
            rule["label"],
        )

    return F.transform(
        F.regexp_extract_all(tagged_text, rule["pattern"], 0), parse_match
    ).cast(_MATCHES_TYPE)


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    def apply_rules(candidates: Column) -> Column:
        matches = let(
            _tag_word_positions(words),
            lambda text: F.flatten(
                F.transform(candidates, lambda rule: _find_rule_matches(rule, text))
            ),
        )
        return F.when(F.size(candidates) > 0, F.sort_array(matches)).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    return let(_prefilter_rules(words, rules), apply_rules)


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    wins_tie = (other["end"] - other["start"] > match["end"] - match["start"]) | (
        other["rule"] < match["rule"]
    )
    return F.when(
        other["priority"] == match["priority"], contains & wins_tie
    ).otherwise(overlaps & (other["priority"] > match["priority"]))


def _drop_suppressed_matches(matches: Column) -> Column:
    # Each rule has at most one match starting at any word, which bounds the index distance between overlapping matches.
    max_length = F.array_max(
        F.transform(matches, lambda match: match["end"] - match["start"])
    )
    search_radius = F.coalesce(max_length, F.lit(0)).cast("int") * F.size(
        F.array_distinct(matches["rule"])
    )

    def should_keep(match: Column, i: Column, radius: Column) -> Column:
        neighbours = F.slice(
            matches, F.greatest(i - radius, F.lit(0)) + 1, 2 * radius + 1
        )
        return ~F.exists(neighbours, lambda other: _suppresses(other, match))

    return let(
        search_radius,
        lambda radius: F.filter(
            matches, lambda match, i: should_keep(match, i, radius)
        ),
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan for license notices. Return one row per input row, including duplicates, with its id and these columns.

    ``n_words``     Word count. Text is lowercased and split on non-alphanumeric ASCII characters.
    ``matches``     All rule matches in text order: ``start`` and ``end`` (zero-based word offsets, end exclusive),
                    ``priority``, ``rule`` (index into ``rules``) and ``label``.
    ``detections``  Matches left after overlap resolution. A match is dropped if it overlaps one of higher priority or
                    is contained in one of equal priority. For equal spans and priorities, the earlier rule wins.
    ``labels``      Sorted, distinct labels of the detections.
    ``score``       Highest detection confidence, or 0 if there are no detections.

    Null or empty text has no words and no matches. Long texts are never truncated.
    """
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text_column, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    confidence_map = F.create_map(
        *(F.lit(value) for pair in CONFIDENCE.items() for value in pair)
    )
    max_confidence = F.array_max(
        F.transform("detections", lambda match: confidence_map[match["priority"]])
    )
    return (
        docs.select(F.col(id_column).alias("id"), words.alias("words"))
        .select(
            "id",
            F.size("words").cast("bigint").alias("n_words"),
            _find_matches(F.col("words"), rules).alias("matches"),
        )
        .withColumn("detections", _drop_suppressed_matches(F.col("matches")))
        .withColumn("labels", F.sort_array(F.array_distinct("detections.label")))
        .withColumn("score", F.coalesce(max_confidence, F.lit(0.0)))
        .withColumnRenamed("id", id_column)
    )
