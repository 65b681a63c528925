"""Split CSV files into records in parallel, with support for multiline quoted fields.

Spark's built-in reader assigns a multiline file to a single task, because a task starting mid-file cannot know whether
it is inside quotes. This module reads each file in blocks of lines. Nearly all lines are *regular*: well-formed records
that match the header's field count and leave the quote state unchanged. These pass directly from scan to output.

A first pass extracts the irregular lines, plus one summary row per block. Composing their quote state transitions
determines which lines form a record, and whether any apparently regular line is actually inside a quoted field.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import QUOTED_FIELD, is_blank, split_fields
from tillhouse.functions.reuse import built_once
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.ordering import row_index_in_partition
from tillhouse.schemas import ROW_NO
from tillhouse.sources.scratch import materialize

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
)
_CLOSES_IN_MID_FIELD = rf'\A{_QUOTED_CONTENT}"(?!,|\r?\z)'

_BLOCK = ["file", "block"]
_PLACE = ["file", "block", "slot"]


class UnclosedQuoteError(ValueError):
    """Raised when a quoted field is still open at end of file, or its closing quote appears mid-field."""


class Header(NamedTuple):
    """A CSV header: column names, line count through the end of the header, its last line and the line separator."""

    names: tuple[str, ...]
    lines: int
    last_line: bytes
    separator: str


class Records(NamedTuple):
    """Accepted records (``row_no``, ``fields``) and rejected records (``file``, ``position``, text, ``reason``)."""

    accepted: DataFrame
    rejected: DataFrame


def _read_lines(spark: SparkSession, paths: Sequence[str], header: Header) -> DataFrame:
    """Read each line's ``text``, location (file, block, slot) and ``regular`` flag. Locations are stable across scans.

    Spark derives split sizes from the reading session's configuration and the cores available at the time, so the
    files are read in a cloned session whose configuration stays fixed.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    text_df = cloned_session.read.text(list(paths), lineSep=header.separator)
    indexed_df = text_df.select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        row_index_in_partition(),
        "value",
    )
    lines_df = (
        literal_rows(spark, [], "file string, block bigint, slot bigint, text string")
        .limit(0)
        .union(indexed_df)
    )
    field_regex = f'(?:{QUOTED_FIELD}|[^,"]*+)'
    is_well_formed = F.col("text").rlike(
        rf"\A(?:{field_regex},){{{len(header.names) - 1}}}+{field_regex}\r?\z"
    )
    return lines_df.withColumn(
        "regular",
        is_well_formed & (F.col("text") != F.lit(header.last_line).cast("string")),
    )


def _extract_irregular_lines(df: DataFrame) -> DataFrame:
    """Return the irregular lines, plus one summary row (slot -1, null text) for each block's regular lines."""
    keyed_df = df.selectExpr(
        *_BLOCK,
        "IF(regular, -1, slot) AS slot",
        "IF(regular, NULL, text) AS text",
        "slot AS at",
    )
    return keyed_df.groupBy(*_PLACE, "text").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )


def _running_aggregate(
    agg_expr: str, partition_by: str, order_by: str, frame_end: str = "CURRENT ROW"
) -> Column:
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return F.expr(
        f"{agg_expr} OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"
    )


def _compose_state_transitions(
    transitions_df: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add the cumulative state transition up to and including each row, as ``flipped`` and ``base``.

    A transition either ``sets`` the state to 0 or 1, ``flips`` it or leaves it unchanged. The resulting state is
    ``base XOR flipped``, where a null base represents the initial state.
    """
    parity_df = transitions_df.withColumn(
        "flipped", _running_aggregate("bit_xor(flips)", partition_by, order_by)
    )
    return parity_df.withColumn(
        "base", _running_aggregate("last(sets ^ flipped, true)", partition_by, order_by)
    )


@built_once
def _effect() -> dict[str, Column]:
    from_unquoted, from_quoted = (
        F.concat_ws("", F.lit(prefix), "text").rlike(_ENDS_INSIDE_QUOTES).cast("int")
        for prefix in ("", '"')
    )
    sets = F.when(from_unquoted == from_quoted, from_unquoted)
    flips = (from_unquoted > from_quoted).cast("int")
    return {"sets": sets, "flips": flips}


def _block_start_states(states_df: DataFrame) -> DataFrame:
    """Return each block's quote state ``at_start``, slot-to-line ``offset`` and its ``open`` record's start line."""
    last_start_exprs = (
        f"max(IF(coalesce(base_before, {state}) = flipped_before, slot, NULL))"
        for state in (0, 1)
    )
    blocks_df = states_df.groupBy(*_BLOCK, "first", "last").agg(
        F.expr("max_by(base ^ flipped, slot) AS sets"),
        F.expr("max_by(IF(base IS NULL, flipped, 0), slot) AS flips"),
        F.expr(f"array({', '.join(last_start_exprs)}) AS last_start"),
    )

    def agg_preceding(agg_expr: str) -> Column:
        return F.coalesce(
            _running_aggregate(agg_expr, "file", "block", "1 PRECEDING"), F.lit(0)
        )

    start_state = agg_preceding("last(coalesce(base, 0) ^ flipped)")
    offset = agg_preceding("sum(last - first + 1)") + F.expr("1 - first")
    df = _compose_state_transitions(blocks_df, "file", "block").withColumns(
        {"at_start": start_state, "offset": offset}
    )
    return df.select(
        *_BLOCK,
        "at_start",
        "offset",
        agg_preceding("max(offset + last_start[at_start])").alias("open"),
    )


def _assign_lines_to_records(irregular_df: DataFrame) -> DataFrame:
    """Annotate each irregular line with its ``line`` number and the start line of its record (``position``).

    ``swallowed`` counts the following regular lines inside quotes; ``ends_inside`` is the quote state after the line.
    """
    block_window = Window.partitionBy(*_BLOCK)
    states_df = _compose_state_transitions(
        irregular_df.withColumns(_effect()), "file, block", "slot"
    ).withColumns(
        {
            "flipped_before": F.lag("flipped", default=0).over(
                block_window.orderBy("slot")
            ),
            "base_before": F.lag("base").over(block_window.orderBy("slot")),
            "next": F.lead("slot").over(block_window.orderBy("slot")),
            "first": F.min("first").over(block_window),
            "last": F.max("last").over(block_window),
        }
    )
    record_start = (
        "IF(coalesce(base_before, at_start) = flipped_before, offset + slot, open)"
    )
    in_quotes = "coalesce(base, at_start) <> flipped"
    effective_slot = "greatest(slot, first - 1)"
    return states_df.join(_block_start_states(states_df), _BLOCK).select(
        *_PLACE,
        "text",
        "offset",
        F.expr(f"offset + {effective_slot} AS line"),
        _running_aggregate(f"max({record_start})", "file, block", "slot").alias(
            "position"
        ),
        F.expr(f"{in_quotes} AS ends_inside"),
        F.expr(
            f"IF({in_quotes}, coalesce(next - 1, last) - {effective_slot}, 0) AS swallowed"
        ),
    )


def _require_closed_quotes(fragments_df: DataFrame, source: str) -> bool:
    """Raise if a quoted field is not closed properly. Return whether any regular lines are inside a quoted field."""
    bad_quote = (F.col("line") > F.col("position")) & F.col("text").rlike(
        _CLOSES_IN_MID_FIELD
    )
    open_record = F.expr("max_by(IF(ends_inside, position, NULL), (line, block))")
    file_stats_df = fragments_df.groupBy("file").agg(
        F.least(F.min(F.when(bad_quote, F.col("position"))), open_record).alias("line"),
        F.max("swallowed").alias("most"),
    )
    unclosed, max_embedded = file_stats_df.selectExpr(
        "min(IF(line IS NULL, NULL, (file, line)))", "max(most)"
    ).first()
    if unclosed:
        location = f"line {unclosed.line} of {unclosed.file}"
        raise UnclosedQuoteError(
            f"{source} is damaged: a quote in {location} never closes"
        )
    return bool(max_embedded)


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def read_records(
    spark: SparkSession,
    source: str,
    paths: Sequence[str],
    header: Header,
    scratch: str | None,
) -> Records:
    """Read the non-blank data records from files that share a header. ``row_no`` sorts in file order.

    Each line may end in LF or CRLF, and line breaks inside quotes are preserved. Records with more fields than the
    header are rejected. Raises ``UnclosedQuoteError`` before any multiline records are assembled.
    """
    lines_df = _read_lines(spark, paths, header)
    regular_df = lines_df.filter("regular").drop("regular")
    fragments_df = materialize(
        _assign_lines_to_records(
            materialize(_extract_irregular_lines(lines_df), scratch)
        ),
        scratch,
    )
    if _require_closed_quotes(fragments_df, source):
        embedded_line_no = F.expr("explode(sequence(line + 1, line + swallowed))")
        embedded_df = (
            fragments_df.filter("swallowed > 0")
            .drop("text")
            .withColumn("line", embedded_line_no)
        )
        embedded_df = materialize(
            embedded_df.withColumn("slot", F.expr("line - offset")), scratch
        )
        fragments_df = fragments_df.unionByName(
            materialize(regular_df.join(embedded_df, _PLACE), scratch)
        )
        regular_df = regular_df.join(embedded_df, _PLACE, "left_anti")
        _require_closed_quotes(fragments_df, source)

    record_text = _strip_trailing_cr(
        F.expr(r"array_join(sort_array(collect_list((line, text))).text, '\n')")
    )
    assembled_df = (
        fragments_df.filter(f"text IS NOT NULL AND position > {header.lines}")
        .groupBy("file", "position")
        .agg(F.min(F.struct(*_PLACE)).alias(ROW_NO), record_text.alias("record_text"))
        .filter(~is_blank(F.col("record_text")))
        .withColumn("fields", split_fields(F.col("record_text")))
    )
    is_too_long = F.size("fields") > len(header.names)
    single_line_df = regular_df.select(
        F.struct(*_PLACE).alias(ROW_NO), _strip_trailing_cr(F.col("text")).alias("text")
    )
    single_line_df = single_line_df.select(
        ROW_NO, split_fields(F.col("text")).alias("fields")
    )
    return Records(
        single_line_df.union(
            assembled_df.filter(~is_too_long).select(ROW_NO, "fields")
        ),
        assembled_df.filter(is_too_long).selectExpr(
            "file", "position", "record_text", "'too_many_fields' AS reason"
        ),
    )
