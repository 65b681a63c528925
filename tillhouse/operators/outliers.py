"""IQR outlier detection: a value is an outlier if it lies strictly outside [Q1 - k * IQR, Q3 + k * IQR]."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.quantiles import exact_quantiles, sorted_values

IQR_FACTOR = 1.5
QUARTILES = {"q1": 0.25, "q3": 0.75}


class Fences(NamedTuple):
    """Lower and upper outlier bounds, as scalars or per-group columns. Null bounds flag no outliers."""

    lower: float | Column | None
    upper: float | Column | None

    @classmethod
    def around(
        cls,
        q1: float | Column | None,
        q3: float | Column | None,
        factor: float = IQR_FACTOR,
    ) -> "Fences":
        if q1 is None or q3 is None:
            return cls(None, None)
        margin = factor * (q3 - q1)
        return cls(q1 - margin, q3 + margin)

    def excludes(self, value: Column) -> Column:
        return (value < F.lit(self.lower)) | (value > F.lit(self.upper))

    def flag(self, value: Column) -> Column:
        """Return 1 for outliers and 0 for all other values, including null."""
        return F.when(self.excludes(value), 1).otherwise(0)


def iqr_fences(df: DataFrame, value: Column, factor: float = IQR_FACTOR) -> Fences:
    """Compute IQR fences from the exact quartiles of the whole table."""
    return Fences.around(*exact_quantiles(df, value, list(QUARTILES.values())), factor)


class TrimIteration(NamedTuple):
    """Statistics for one iteration of IQR outlier trimming."""

    value_count: int
    q1: float
    q3: float
    lower_fence: float
    upper_fence: float
    removed_count: int


def trim_until_stable(
    df: DataFrame, value: Column, factor: float = IQR_FACTOR
) -> Iterator[TrimIteration]:
    """Trim outliers repeatedly, yielding each iteration up to and including the first that removes nothing.

    The remaining values always form a contiguous range in sort order, so no rows need to be filtered. Each iteration
    only looks up that range's quartiles and the positions of the new fences. As the fences converge, the existing
    histogram answers these lookups without further scans.
    """
    with sorted_values(df, value, many_questions=True) as values:
        current_range = values.positions
        while current_range:
            q1, q3 = values.quantiles(QUARTILES.values(), current_range)
            fences = Fences.around(q1, q3, factor)
            inlier_range = values.positions_between(*fences)
            next_range = range(
                max(current_range.start, inlier_range.start),
                min(current_range.stop, inlier_range.stop),
            )
            yield TrimIteration(
                len(current_range),
                q1,
                q3,
                *fences,
                len(current_range) - len(next_range)
            )
            if next_range == current_range:
                return
            current_range = next_range
