"""Array expressions that scale to texts with a very large number of matches."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Embed a nested value in the query plan as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not re-evaluate it per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return 0, 1, ... ``count`` - 1. The result is empty for 0, where ``sequence`` would count downwards."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan starting from 0.

    Appending copies the array, so n elements are processed in chunks of sqrt(n).
    """
    zero = F.lit(0).cast("bigint")

    def scan_left(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial).cast("array<bigint>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_chunks(values: Column) -> Column:
        chunk_size = F.sqrt(F.size(values)).cast("int") + 1
        return F.transform(
            index_range(chunk_size),
            lambda i: F.slice(values, i * chunk_size + 1, chunk_size),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, zero, combine))
        seeds = F.slice(scan_left(zero, totals), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                seeds,
                lambda chunk, seed: F.slice(scan_left(seed, chunk), 2, F.size(chunk)),
            )
        )

    return let(let(numbers, split_into_chunks), scan_chunks)


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an integer array."""
    return _prefix_scan(numbers, lambda a, b: a + b)


def cumulative_max(numbers: Column) -> Column:
    """Return the inclusive cumulative maximum of an integer array, with a lower bound of 0."""
    return _prefix_scan(numbers, lambda a, b: F.greatest(a, b))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open (``start``, ``end``) spans and return them sorted."""

    def merge_endpoints(endpoints: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        new_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def sort_endpoints(array: Column) -> Column:
        return F.struct(
            F.sort_array(array["start"]).alias("starts"),
            F.sort_array(array["end"]).alias("ends"),
        )

    return let(let(spans, sort_endpoints), merge_endpoints)
