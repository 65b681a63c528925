"""Null-preserving arithmetic on doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Apply this first: Spark sorts NaN above all numbers and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_even(value: Column, places: int = 2) -> Column:
    """Round half to even at ``places`` decimal places, scaling in double precision. Never returns -0.0."""
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as an unrounded double, or null if the total is 0."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
