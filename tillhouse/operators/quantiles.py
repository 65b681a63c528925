"""Distributed exact quantiles. Unlike Spark's ``percentile``, these do not gather all values in a single task.

A quantile p lies at the zero-based position ``p * (n - 1)`` of the n sorted non-null values, and is interpolated
linearly between its two neighbours.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import with_exclusive_prefix_sum
from tillhouse.operators.sizes import estimated_bytes, materialize_for_size_stats
from tillhouse.sources.scratch import materialize

# The initial histogram is logarithmic. At this resolution the full range of doubles needs fewer than 750,000 bins,
# and amounts from a cent to a million need fewer than 5,000.
BINS_PER_LOG_UNIT = 256

# A bin too coarse to resolve a position is split into this many sub-bins. Four splits isolate any double.
BINS_PER_SPLIT = 4096

BYTES_PER_PARTITION = 8 * 2**20


class _Bin(NamedTuple):
    """A histogram bin: a contiguous range of the sorted values, of which only the minimum and maximum are known."""

    low: float
    high: float
    positions: range

    def hides(self, position: int) -> bool:
        """Return whether ``position`` is in this bin but its value cannot be determined from the bin's bounds."""
        return self.low < self.high and position in self.positions[1:-1]


def _collect_histogram(value_counts: DataFrame, *bin_keys: Column) -> list[Row]:
    aggregates = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("count").alias("size"),
    )
    return sorted(
        value_counts.groupBy(*bin_keys)
        .agg(*aggregates)
        .select("low", "high", "size")
        .collect()
    )


def _iter_bins(histogram: Iterable[Row], start: int) -> Iterator[_Bin]:
    for low, high, size in histogram:
        yield _Bin(low, high, range(start, start + size))
        start += size


def _sub_bin_index(bin_: _Bin) -> Column:
    """Return the index of the equal-width sub-bin containing each value, or null for values outside the bin."""
    value = F.col("value")
    low = bin_.low
    high = bin_.high
    return F.when(
        value.between(low, high), F.floor((value - low) / (high - low) * BINS_PER_SPLIT)
    )


class SortedValues:
    """Positional access to a column's values in sort order, without sorting or collecting them.

    An initial pass builds a histogram of bounded size. When a query needs more resolution, another pass splits only
    the relevant bins. Only per-bin aggregates are shuffled.
    """

    def __init__(self, value_counts: DataFrame):
        """Build the histogram. ``value_counts`` has the columns ``value`` and ``count``, and is read once per pass."""
        self._weighted = value_counts
        magnitude = F.rint(F.ln(F.abs("value")) * BINS_PER_LOG_UNIT)
        self._cells = list(
            _iter_bins(
                _collect_histogram(value_counts, F.signum("value"), magnitude), start=0
            )
        )
        self.positions = range(self._cells[-1].positions.stop if self._cells else 0)

    def quantiles(
        self, probabilities: Iterable[float], positions: range
    ) -> list[float]:
        """Return the quantiles of the values in a non-empty range of positions."""
        ranks = [probability * (len(positions) - 1) for probability in probabilities]
        neighbours = self._values_at(
            [
                positions[round_fn(rank)]
                for rank in ranks
                for round_fn in (math.floor, math.ceil)
            ]
        )
        return [
            low if low == high else low + (high - low) * (rank % 1)
            for rank, low, high in zip(ranks, neighbours[::2], neighbours[1::2])
        ]

    def positions_between(self, low: float, high: float) -> range:
        """Return the positions of the values between ``low`` and ``high``, inclusive."""
        while True:
            start = bisect_left(self._cells, low, key=attrgetter("high"))
            stop = bisect_right(self._cells, high, key=attrgetter("low"))
            if start >= stop:
                return range(0)
            first_bin, last_bin = self._cells[start], self._cells[stop - 1]
            partial_bins = {
                bin_
                for bin_ in (first_bin, last_bin)
                if bin_.low < low or bin_.high > high
            }
            if not partial_bins:
                return range(first_bin.positions.start, last_bin.positions.stop)
            self._cut(partial_bins)

    def _values_at(self, positions: Sequence[int]) -> list[float]:
        while unresolved_bins := {
            bin_
            for position in positions
            if (bin_ := self._cell_at(position)).hides(position)
        }:
            self._cut(unresolved_bins)
        bins = map(self._cell_at, positions)
        return [
            bin_.low if position == bin_.positions.start else bin_.high
            for position, bin_ in zip(positions, bins)
        ]

    def _cell_at(self, position: int) -> _Bin:
        return self._cells[
            bisect_right(self._cells, position, key=attrgetter("positions.stop"))
        ]

    def _cut(self, bins: set[_Bin]) -> None:
        sub_bin_keys = [_sub_bin_index(bin_) for bin_ in bins]
        histogram = _collect_histogram(
            self._weighted.filter(F.coalesce(*sub_bin_keys).isNotNull()), *sub_bin_keys
        )
        for bin_ in bins:
            sub_bin_rows = (
                row for row in histogram if bin_.low <= row.low <= bin_.high
            )
            index = bisect_left(self._cells, bin_.low, key=attrgetter("low"))
            self._cells[index : index + 1] = _iter_bins(
                sub_bin_rows, bin_.positions.start
            )


@contextmanager
def sorted_values(
    rows: DataFrame, value: Column, *, many_questions: bool = False
) -> Iterator[SortedValues]:
    """Yield a ``SortedValues`` over the non-null, non-NaN values, cached until the context exits.

    Set ``many_questions`` to pre-aggregate duplicate values, which pays off when running many queries.
    """
    values = rows.select(value.cast("double").alias("value")).dropna()
    value_counts = (
        values.groupBy("value").count()
        if many_questions
        else values.withColumn("count", F.lit(1))
    )
    # Spark does not coalesce the small shuffle partitions of a cached plan, and each would add a task to every pass.
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(values) // BYTES_PER_PARTITION,
    )
    value_counts = value_counts.coalesce(min(num_partitions, 2**31 - 1)).persist()
    try:
        yield SortedValues(value_counts)
    finally:
        value_counts.unpersist()


def exact_quantiles(
    rows: DataFrame, value: Column, probabilities: Sequence[float]
) -> list[float | None]:
    """Return exact quantiles over the whole table, or None for each probability if there are no values.

    Ages typically need one pass, and monetary amounts two or three.
    """
    with sorted_values(rows, value) as values:
        return (
            values.quantiles(probabilities, values.positions)
            if values.positions
            else [None] * len(probabilities)
        )


def exact_median(rows: DataFrame, value: Column) -> float | None:
    """Return the exact median, averaging the middle two values for an even count, or None if there are no values."""
    return exact_quantiles(rows, value, [0.5])[0]


def grouped_quantiles(
    value_counts: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a quantile column for each named probability. Null keys form their own group.

    ``value_counts`` holds each group's distinct non-null values with their ``count``. They are sorted globally so that
    a large group spans many tasks. A position within a group is the global position minus the group's start offset.
    """
    ranked = materialize(
        with_exclusive_prefix_sum(
            value_counts.select(*by, value, "count"), [*by, value], "count", "before"
        )
    )
    group_stats = ranked.groupBy(*by).agg(
        F.min("before").alias("start"), F.sum("count").alias("size")
    )
    ranked = lookup(
        ranked,
        materialize_for_size_stats(group_stats),
        by,
        spread_by=value,
        null_matches_null=True,
    )
    first_position = F.col("before") - F.col("start")

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (first_position <= position)
                & (position < first_position + F.col("count")),
                F.col(value),
            )
        )

    def quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * probability
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return F.when(low == high, low).otherwise(
            low + (high - low) * (position - F.floor(position))
        )

    return (
        ranked.groupBy(*by, "size")
        .agg(*(quantile(p).alias(name) for name, p in probabilities.items()))
        .drop("size")
    )
