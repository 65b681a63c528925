"""Detect and redact credentials in a single pass, using only built-in functions and no shuffle.

Signatures match secrets with a known format. Any other long run of one character class is a candidate, and is reported
as a secret if some window of it reaches the class's entropy threshold and it does not match the allow-list.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    typed_literal,
    let,
    merge_spans,
    cumulative_max,
    cumulative_sum,
)


class Signature(NamedTuple):
    """A known secret format. ``group`` captures the secret and must end the pattern; ``min_length`` applies to it."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy rule for runs of at least ``window`` alphabet characters that match every pattern in ``needs``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float
    needs: Sequence[str]


class AllowList(NamedTuple):
    """Patterns that exempt a candidate by matching inside it, or immediately before it within ``CONTEXT_CHARS``."""

    values: Sequence[str] = ()
    contexts: Sequence[str] = ()


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Signature("access", "AKIA[A-Z0-9]{16,}"),
    Signature("hex", "[0-9a-f]{24,}"),
)

# Windows of random characters average 3.5, 4.0, 4.0 and 4.25 bits in these classes, with a spread of about 0.17.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_hex", digits + "abcdefABCDEF", 24, 3.0, ("[0-9]", "[a-fA-F]")
    ),
    CharacterClass(
        "entropy_upper", digits + ascii_uppercase, 24, 3.75, ("[0-9][A-Z]++[0-9]",)
    ),
    CharacterClass(
        "entropy_lower", digits + ascii_lowercase, 24, 3.75, ("[0-9][a-z]++[0-9]",)
    ),
    CharacterClass(
        "entropy_base64",
        digits + ascii_letters + "+/_-",
        24,
        4.05,
        ("[0-9]", "[a-z][A-Z]", "[A-Z]{2}"),
    ),
)

# Values: placeholders, character sequences, UUIDs and word paths. Contexts: checksums, data URIs and public keys.
ALLOW_LIST = AllowList(
    values=(
        "(?i)example|sample|dummy|placeholder|changeme|redacted|xxxxx",
        "(?i)abcdefgh|01234567|12345678|qwertyui",
        r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
        r"(\A|[/_-])(([A-Za-z][a-z]++|[0-9]++)[/_-]){3}",
    ),
    contexts=(
        r"(?i)\b(md5|sha-?\d+|checksum|digest|commit|revision|etag|integrity|fingerprint)(sum)?\W{1,4}(sha\d+-)?",
        r"(?i)data:[\w.+-]+/[\w.+-]+;base64,",
        r"ssh-(rsa|dss|ed25519) ",
    ),
)

CONTEXT_CHARS = 48
PLACEHOLDER = "[SECRET]"

_SPANS_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string, entropy: double, allowed: boolean>>"
_PAGE_SIZE = 1024


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy (bits per character) over a sliding ``window``, or 0 for shorter values.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Each step changes two counts,
    so the counts and the sum are updated incrementally instead of being recomputed for each window.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    deltas = typed_literal(
        [after - before for before, after in zip(terms, terms[1:])], "array<double>"
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrement = F.when(outgoing >= 0, deltas[counts[outgoing] - 1]).otherwise(0.0)
        total = acc["total"] + F.when(incoming == outgoing, 0.0).otherwise(
            deltas[counts[incoming]] - decrement
        )
        return build_state(
            F.transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            ),
            total,
            F.when(step["full"], F.least(acc["lowest"], total)).otherwise(
                acc["lowest"]
            ),
        )

    def build_steps(codes: Column) -> Column:
        def build_step(code: Column, i: Column) -> Column:
            outgoing = F.coalesce(F.get(codes, i - window), F.lit(-1))
            return F.struct(
                code.alias("enters"),
                outgoing.alias("leaves"),
                (i >= window - 1).alias("full"),
            )

        return F.transform(codes, build_step)

    codes = F.transform(
        F.regexp_extract_all(value, F.lit("(?s)."), 0),
        lambda char: F.position(char, F.lit(alphabet)),
    )
    init = build_state(
        F.array_repeat(F.lit(0), len(alphabet) + 1), F.lit(0.0), F.lit(terms[window])
    )
    return F.aggregate(
        let(codes, build_steps),
        init,
        slide_window,
        lambda acc: (terms[window] - acc["lowest"]) / window,
    )


def _peak_entropy_until_threshold(value: Column, rule: CharacterClass) -> Column:
    """Compute peak entropy page by page to bound memory, stopping at the first page that reaches the threshold."""
    pages = F.regexp_extract_all(
        value,
        F.lit(f"(?=(.{{1,{_PAGE_SIZE + rule.window - 1}}}+)).{{1,{_PAGE_SIZE}}}+"),
        1,
    )

    def update_peak(peak: Column, page: Column) -> Column:
        new_peak = F.greatest(peak, peak_entropy(page, rule.alphabet, rule.window))
        return F.when(peak < rule.min_bits, new_peak).otherwise(peak)

    return F.aggregate(pages, F.lit(0.0), update_peak)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each non-overlapping match's ``value``, ``end`` offset and ``gap`` (the text since the previous match)."""

    def add_end_offsets(matches: Column) -> Column:
        ends = cumulative_sum(
            F.transform(
                matches, lambda match: F.length(match["gap"]) + F.length(match["value"])
            )
        )
        return F.zip_with(matches, ends, lambda match, end: match.withField("end", end))

    def build_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        matches = F.zip_with(
            gaps,
            values,
            lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
        )
        return F.when(F.size(values) > 0, let(matches, add_end_offsets)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches)


def _signature_spans(
    text: Column, signature: Signature, rank: int, whole_matches: bool
) -> Column:
    def secret_length(match: Column) -> Column:
        return F.length(
            F.regexp_extract(match["value"], signature.pattern, signature.group)
        )

    def to_span(match: Column) -> Column:
        start = match["end"] - (
            F.length(match["value"]) if whole_matches else secret_length(match)
        )
        return F.struct(
            start,
            F.lit(rank),
            match["end"],
            F.lit(signature.kind),
            F.lit(None),
            F.lit(False),
        )

    matches = F.filter(
        _find_matches(text, signature.pattern),
        lambda m: secret_length(m) >= signature.min_length,
    )
    return F.transform(matches, to_span).cast(_SPANS_TYPE)


def _matches_any(text: Column, patterns: Sequence[str], suffix: str = "") -> Column:
    return (
        text.rlike("|".join(f"(?:{pattern}){suffix}" for pattern in patterns))
        if patterns
        else F.lit(False)
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex for a maximal run. Java tests class members one by one, so they are collapsed into ranges."""
    codes = set(map(ord, alphabet))
    starts, ends = (
        sorted(chr(code) for code in codes if code + offset not in codes)
        for offset in (-1, 1)
    )
    char_ranges = "".join(
        f"{re.escape(start)}-{re.escape(end)}" for start, end in zip(starts, ends)
    )
    return f"(?<![{char_ranges}])[{char_ranges}]{{{min_length},}}+"


def _candidate_spans(
    text: Column, rule: CharacterClass, allow_list: AllowList, rank: int
) -> Column:
    """Return the high-entropy or ``allowed`` runs of one character class. Entropy is not computed for allowed runs."""

    def to_span(match: Column) -> Column:
        value = match["value"]
        context = F.right(match["gap"], F.lit(CONTEXT_CHARS))
        has_required_patterns = value.rlike(
            r"\A" + "".join(f"(?=.*?{pattern})" for pattern in rule.needs)
        )

        def score_run(is_allowed: Column) -> Column:
            entropy = F.when(
                ~is_allowed & has_required_patterns,
                _peak_entropy_until_threshold(value, rule),
            )
            start = match["end"] - F.length(value)
            return F.struct(
                start, F.lit(rank), match["end"], F.lit(rule.kind), entropy, is_allowed
            )

        return let(
            _matches_any(value, allow_list.values)
            | _matches_any(context, allow_list.contexts, r"\z"),
            score_run,
        )

    spans = F.transform(
        _find_matches(text, _build_run_pattern(rule.alphabet, rule.window)), to_span
    ).cast(_SPANS_TYPE)
    return F.filter(
        spans, lambda span: span["allowed"] | (span["entropy"] >= rule.min_bits)
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span. Among spans with identical bounds, keep the lowest rank.

    After sorting by start, longest first, a span is kept if it ends after all preceding spans.
    """

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("a"), (-span["end"]).alias("b"), span.alias("span")
        )

    def keep_outermost(ordered: Column) -> Column:
        return let(
            cumulative_max(ordered["end"]),
            lambda max_ends: F.filter(
                ordered,
                lambda s, i: s["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0)),
            ),
        )

    return let(F.sort_array(F.transform(spans, add_sort_key))["span"], keep_outermost)


def secret_spans(
    text: Column,
    signatures: Sequence[Signature] = SIGNATURES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return a text's secrets as (``kind``, ``start``, ``end``, ``entropy``), sorted by start and then rule order.

    Offsets are zero-based code points, and the end is exclusive. Every signature match is reported, with null entropy.
    A high-entropy run is reported unless it is allow-listed or contained in another finding or an allow-listed run.
    A null or empty text has no spans. At least one character class is required.

    A signature's span covers only the secret or, with ``whole_matches``, the full match including e.g. ``token = "``.
    """
    text = F.coalesce(text, F.lit(""))
    per_signature = (
        _signature_spans(text, sig, rank, whole_matches)
        for rank, sig in enumerate(signatures)
    )
    signature_spans = F.flatten(F.array(F.array(), *per_signature))
    candidates = [
        _candidate_spans(text, rule, allow_list, rank)
        for rank, rule in enumerate(classes, len(signatures))
    ]
    run_pattern = _build_run_pattern(
        "".join(rule.alphabet for rule in classes), min(rule.window for rule in classes)
    )

    def add_entropy_spans(spans: Column) -> Column:
        entropy_spans = F.filter(
            _drop_nested_spans(F.concat(spans, *candidates)),
            lambda s: s["entropy"].isNotNull(),
        )
        return F.sort_array(
            F.when(text.rlike(run_pattern), F.concat(spans, entropy_spans)).otherwise(
                spans
            )
        )

    return F.transform(
        let(signature_spans.cast(_SPANS_TYPE), add_entropy_spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "entropy"))
        ),
    )


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Merge the spans and replace each merged span with the placeholder. Null text stays null."""

    def slice_text(pages: Column, start: Column, end: Column) -> Column:
        # Spark scans a string from the start to find an offset, so pass only the pages that cover the range.
        first, last = ((offset / _PAGE_SIZE).cast("int") for offset in (start, end))
        return F.substr(
            F.array_join(F.slice(pages, first + 1, last - first + 1), ""),
            start % _PAGE_SIZE + 1,
            end - start,
        )

    def replace_spans(merged: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("bigint")), merged["end"])
        ends = F.concat(merged["start"], F.array(F.length(text).cast("bigint")))
        clean_segments = let(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0),
            lambda pages: F.zip_with(
                starts, ends, lambda start, end: slice_text(pages, start, end)
            ),
        )
        return F.when(
            F.size(merged) > 0, F.array_join(clean_segments, placeholder)
        ).otherwise(text)

    return let(merge_spans(spans), replace_spans)


def scan_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **rules
) -> DataFrame:
    """Return the id and ``spans`` of every row, including duplicates. ``rules`` are passed to ``secret_spans``."""
    return docs.select(
        id_column, secret_spans(F.col(text_column), **rules).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    length_column: str | None = None,
    placeholder: str = PLACEHOLDER,
    **rules,
) -> DataFrame:
    """Redact secrets, preserving all rows and columns, and update ``length_column`` of redacted rows if it exists.

    Rows without secrets, including null or empty texts, are unchanged. ``rules`` are passed to ``secret_spans``.
    """
    text, row = F.col(text_column), F.col("row")
    redacted_text = redact(text, secret_spans(text, **rules), placeholder)
    redacted = docs.select(F.struct("*").alias("row"), redacted_text.alias("text"))
    updated_row = row.withField(text_column, F.col("text"))
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            length_column, F.length("text").cast(docs.schema[length_column].dataType)
        )
    return redacted.select(
        F.inline(
            F.array(
                F.when(F.col("text") != row[text_column], updated_row).otherwise(row)
            )
        )
    )
