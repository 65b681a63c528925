"""Deterministic, seeded random values for each row.

``rand(seed)`` depends on partitioning, so its output can change with cluster size or task recomputation. Hashing the
row identifier keeps the values reproducible.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generate uniform random values keyed by the ``identity`` column. Different labels give independent values."""

    identity: Column
    seed: int

    def unit(self, label: str) -> Column:
        """Return a random double in [0, 1)."""
        return (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(f"{self.seed}/{label}"), self.identity), 11
            )
            * 2.0**-53
        )

    def chance(self, label: str, probability: float) -> Column:
        return self.unit(label) < probability

    def between(self, label: str, low: float, high: float) -> Column:
        return self.unit(label) * (high - low) + low

    def whole(self, label: str, low: int, high: int) -> Column:
        """Return a random bigint between ``low`` and ``high``, inclusive."""
        return F.floor(self.unit(label) * (high - low + 1)) + low

    def choice(self, label: str, values: Sequence[str | None]) -> Column:
        return F.get(
            F.lit(list(values)), self.whole(label, 0, len(values) - 1).cast("int")
        )

    def day(self, label: str, start_date: date, end_date: date) -> Column:
        """Return a random ``yyyy-MM-dd`` string between ``start_date`` and ``end_date``, inclusive."""
        offset = self.whole(label, 0, (end_date - start_date).days).cast("int")
        return F.date_add(F.lit(start_date.isoformat()).cast("date"), offset).cast(
            "string"
        )
