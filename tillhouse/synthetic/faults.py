"""Inject data quality faults into a DataFrame. The same seed selects the same rows regardless of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import RowRandomGenerator


def inject_values(
    df: DataFrame,
    column: str,
    value: Column | str | float | None,
    rate: float,
    seed: int,
    *,
    identity: str,
    flag: str | None = None,
) -> DataFrame:
    """Overwrite ``column`` with ``value`` in each row with probability ``rate``.

    ``identity`` names a column that uniquely identifies rows. ``flag`` optionally names a boolean column to add that
    marks the selected rows.
    """
    is_selected = RowRandomGenerator(F.col(identity), seed).chance(
        f"fault in {column}", rate
    )
    column_updates = {
        column: F.when(is_selected, F.lit(value)).otherwise(F.col(column))
    }
    return df.withColumns(column_updates | ({flag: is_selected} if flag else {}))


def inject_duplicates(
    df: DataFrame, rate: float, seed: int, *, identity: str
) -> DataFrame:
    """Duplicate each row with probability ``rate``, flagging the duplicates with ``is_copy``. Scans the input once."""
    is_selected = RowRandomGenerator(F.col(identity), seed).chance("copy", rate)
    return df.withColumn(
        "is_copy",
        F.explode(F.when(is_selected, F.lit([False, True])).otherwise(F.lit([False]))),
    )
