"""Incrementally maintained aggregates that add rows inserted into a source table and subtract rows removed from it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    count_amounts,
    exact_difference,
    exact_sum,
    round_to_cents,
)
from tillhouse.functions.numbers import null_to_zero
from tillhouse.plans import measures
from tillhouse.plans.star import build_sales, delivered
from tillhouse.schemas import COPIES
from tillhouse.sources.stored_table import StoredTable

# Only additive measures are stored. Non-null counts distinguish a sum of 0 from one whose values were all retracted.
_COUNT_COLUMNS = ("row_count", "orders", "units", "unit_values", "total_values")


@dataclass(frozen=True)
class RunningTotals:
    """Order, unit and revenue totals grouped by ``keys``, over the rows that ``counted`` derives from stored orders.

    ``counted`` must be deterministic and process each order independently. The source table version is committed
    atomically with the totals, so each change is applied exactly once even if a job is interrupted.
    """

    table: StoredTable
    keys: Sequence[str]
    counted: Callable[[DataFrame], DataFrame]

    def figures(self, orders: DataFrame) -> DataFrame:
        """Aggregate orders into additive measures. Rows with negative ``COPIES`` are subtracted."""
        revenue, weight = F.col("revenue"), F.col(COPIES)
        return (
            measures.with_row_weight(self.counted(orders))
            .groupBy(*self.keys)
            .agg(
                measures.fact_rows().alias("row_count"),
                measures.orders(),
                measures.units(),
                measures.fact_rows("quantity IS NOT NULL").alias("unit_values"),
                count_amounts(revenue, weight).alias("total_values"),
                exact_sum(revenue, weight).alias("total"),
            )
        )

    def add(self, delta: DataFrame, **properties: Any) -> None:
        """Merge a delta into the stored totals and commit it with ``properties``, dropping empty groups."""
        sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        combined = self.table.read().unionByName(delta)
        totals = combined.groupBy(*self.keys).agg(
            *sums, exact_sum("total").alias("total")
        )
        self.table.replace(totals.filter("row_count > 0"), **properties)

    def catch_up(self, orders: StoredTable) -> None:
        """Update the totals incrementally. Recompute in full only on the first run or after the orders are reloaded."""
        commit = orders.current()
        load_no, change_no = (
            self.table.current().properties["source_version"]
            if self.table.exists()
            else (None, None)
        )
        if [load_no, change_no] == commit.version:
            return
        if load_no != commit.load_no:
            self.table.replace(
                self.figures(orders.read(commit)), source_version=commit.version
            )
            return
        removed, added = orders.changes_since(change_no, commit)
        delta = self.figures(added)
        if removed is not None:
            negated = (f"-{name}" for name in (*_COUNT_COLUMNS, "total"))
            delta = delta.union(self.figures(removed).selectExpr(*self.keys, *negated))
        self.add(delta, source_version=commit.version)

    def read(self) -> DataFrame:
        """Return ``orders``, ``units`` and ``revenue`` (rounded to cents) per group. Sums with no values are null."""
        units = F.expr("IF(unit_values > 0, units, NULL)")
        total = F.expr("IF(total_values > 0, total, NULL)")
        return self.table.read().select(
            *self.keys,
            "orders",
            units.alias("units"),
            round_to_cents(total).alias("revenue"),
        )


def monthly_revenue(table: StoredTable, products: DataFrame) -> RunningTotals:
    """Return monthly totals for delivered orders with a non-null order date."""

    def build_delivered_sales(orders: DataFrame) -> DataFrame:
        return build_sales(
            delivered(orders).filter("order_date IS NOT NULL"), None, products
        )

    return RunningTotals(table, ["year_month"], build_delivered_sales)


def restate_totals(totals: RunningTotals, orders: StoredTable) -> DataFrame:
    """Update the stored totals and return each group's orders and revenue before and after, defaulting to 0."""
    before = totals.table.read().withColumn("side", F.lit("before"))
    totals.catch_up(orders)
    snapshots = before.union(totals.table.read().withColumn("side", F.lit("after")))

    def sum_measure(name: str, side: str) -> Column:
        return null_to_zero(F.sum(F.when(F.col("side") == side, F.col(name))))

    return snapshots.groupBy(*totals.keys).agg(
        sum_measure("orders", "before").alias("orders_before"),
        round_to_cents(sum_measure("total", "before")).alias("revenue_before"),
        sum_measure("orders", "after").alias("orders_after"),
        round_to_cents(sum_measure("total", "after")).alias("revenue_after"),
        round_to_cents(
            exact_difference(
                sum_measure("total", "after"), sum_measure("total", "before")
            )
        ).alias("revenue_change"),
    )
