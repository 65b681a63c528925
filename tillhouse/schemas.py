"""Schemas for the three exports: column names, types and the pipeline stage that requires each column."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

INGEST = "ingest"
CLEANING = "cleaning"
REPORT = "report"

# Canonical order statuses, as normalized by the cleaning stage.
DELIVERED, RETURNED = "Delivered", "Returned"
STATUSES = (DELIVERED, "Shipped", "Cancelled", RETURNED, "Pending")

# Columns that the loader adds to an export: the row's position and, for orders, its arrival time.
ROW_NO, RECEIVED_AT = "row_no", "received_at"
LOADER_COLUMNS = (ROW_NO, RECEIVED_AT)

# Columns that the loader adds to a change feed.
UPDATE_NO, UPDATED_AT = "update_no", "updated_at"

# Whether an incremental job inserted or updated a stored row.
CHANGE_KIND = "change_kind"

# Internal columns that stored tables may include for incremental jobs; not exposed to analysts.
METADATA_COLUMNS = (*LOADER_COLUMNS, UPDATE_NO, UPDATED_AT, CHANGE_KIND)

# Number of identical facts that a row represents in pre-aggregated tables.
COPIES = "_copies"

# Derived columns that the fact table adds to a cleaned order, in column order.
FACT_DERIVED_COLUMNS = (
    "order_year",
    "order_month",
    "order_quarter",
    "order_week",
    "day_of_week",
    "year_month",
    "category",
    "price_tier",
    "segment",
    "discount_amount",
    "net_revenue",
)


class Field(NamedTuple):
    """A column's name, its Spark type and the first stage that requires it, if any."""

    name: str
    type: str
    needed_by: str | None = None


@dataclass(frozen=True)
class Layout:
    """The declared schema of one export. ``derived`` lists the columns added by downstream stages."""

    name: str
    key: str
    fields: tuple[Field, ...]
    derived: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def needed_by(self, *stages: str) -> list[str]:
        return [field.name for field in self.fields if field.needed_by in stages]


CUSTOMERS = Layout(
    "customers",
    "customer_id",
    (
        Field("customer_id", "string", INGEST),
        Field("name", "string", INGEST),
        Field("email", "string", INGEST),
        Field("phone", "string"),
        Field("city", "string", INGEST),
        Field("segment", "string", INGEST),
        Field("age", "double", CLEANING),
        Field("signup_date", "string", INGEST),
    ),
)

PRODUCTS = Layout(
    "products",
    "product_id",
    (
        Field("product_id", "string", INGEST),
        Field("product_name", "string", INGEST),
        Field("category", "string", INGEST),
        Field("brand", "string", CLEANING),
        Field("cost_price", "double", INGEST),
        Field("sell_price", "double", INGEST),
    ),
    derived=("margin_pct",),
)

ORDERS = Layout(
    "orders",
    "order_id",
    (
        Field("order_id", "string", INGEST),
        Field("customer_id", "string", INGEST),
        Field("product_id", "string", INGEST),
        Field("order_date", "string", INGEST),
        Field("quantity", "bigint", INGEST),
        Field("discount", "double", CLEANING),
        Field("revenue", "double", INGEST),
        Field("shipping_city", "string", CLEANING),
        Field("status", "string", INGEST),
        Field("channel", "string", REPORT),
        Field("payment_method", "string"),
    ),
    derived=("is_outlier", *FACT_DERIVED_COLUMNS, COPIES),
)

LAYOUTS = (CUSTOMERS, PRODUCTS, ORDERS)


class Exports(NamedTuple):
    """The three DataFrames passed between pipeline stages, in ``LAYOUTS`` order."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
