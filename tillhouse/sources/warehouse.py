"""Read, write and query the warehouse's star schema."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.ordering import paginate
from tillhouse.parallel import run_concurrently
from tillhouse.schemas import METADATA_COLUMNS
from tillhouse.sources.stored_table import Commit, StoredTable, prepare_for_write

log = logging.getLogger(__name__)

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_ORDERS = "fact_orders"
KEYS = {
    DIM_CUSTOMERS: "customer_id",
    DIM_PRODUCTS: "product_id",
    FACT_ORDERS: "order_id",
}

# Year has low enough cardinality for each task to write its own files per partition, so no shuffle is needed.
PARTITIONING = {FACT_ORDERS: ("order_year",)}


class Warehouse:
    """A directory of stored tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table without the metadata columns used by incremental jobs."""
        return self.table(name).read().drop(*METADATA_COLUMNS)

    def read_star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the fact, customer and product tables, in the order that reports and panels expect."""
        return self.read(FACT_ORDERS), self.read(DIM_CUSTOMERS), self.read(DIM_PRODUCTS)

    def page(
        self,
        name: str,
        order_by: Sequence[Column | str],
        page_index: int,
        page_size: int,
    ) -> DataFrame:
        """Return one zero-indexed page of a table. All sortable columns break ties, so pages never overlap."""
        df = self.read(name)
        tiebreakers = [
            quoted(column) for column, dtype in df.dtypes if not dtype.startswith("map")
        ]
        return paginate(df, [*order_by, *tiebreakers], page_index, page_size)

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        keys: Mapping[str, str] = KEYS,
        **properties: Any,
    ) -> dict[str, int]:
        """Overwrite several tables and return their row counts.

        All tables are staged before any is published, so a failed write leaves the existing ones intact.
        """

        def stage_table(name: str) -> tuple[Commit, int]:
            observation = Observation()
            partition_by = PARTITIONING.get(name, ())
            df = prepare_for_write(tables[name], partition_by).observe(
                observation, F.count("*").alias("rows")
            )
            commit = self.table(name).stage(
                df, keys.get(name), partition_by, **properties
            )
            return commit, observation.get["rows"]

        staged = run_concurrently(
            self.spark, (partial(stage_table, name) for name in tables)
        )
        for name, (commit, row_count) in zip(tables, staged):
            self.table(name).publish(commit)
            log.info("%s now holds %d rows", name, row_count)
        return {name: row_count for name, (_, row_count) in zip(tables, staged)}

    def run_sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query with the three star schema tables registered as temporary views of the same names.

        The SQL must parse as a single read-only query; DDL and DML statements raise an error.
        """
        query = query.strip().rstrip(";")
        self.spark._jsparkSession.sessionState().sqlParser().parsePlan(query)
        for name in KEYS:
            self.read(name).createOrReplaceTempView(name)
        # A query is the only standalone statement that is also valid in parentheses, so this rejects all others.
        return self.spark.sql(f"({query}\n)")
