"""The star schema: the customer and product dimensions and the order fact table."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.bands import age_group, price_tier
from tillhouse.functions.dates import calendar_parts, tenure_days, extract_year
from tillhouse.functions.money import discount_amount
from tillhouse.functions.reuse import built_once
from tillhouse.functions.text import quoted
from tillhouse.operators.lookup import lookup
from tillhouse.operators.outliers import Fences
from tillhouse.operators.sizes import materialize_for_size_stats
from tillhouse.parallel import run_concurrently
from tillhouse.plans import cleaning
from tillhouse.schemas import (
    COPIES,
    DELIVERED,
    FACT_DERIVED_COLUMNS,
    LOADER_COLUMNS,
    PRODUCTS,
    Exports,
)
from tillhouse.sources.tables import SNAPSHOT_DATE, read_exports

PRODUCT_ATTRIBUTES = ("category", "price_tier")


def delivered(orders: DataFrame) -> DataFrame:
    """Filter orders or facts to delivered rows, which are the ones that count as revenue."""
    return orders.filter(f"status = '{DELIVERED}'")


@built_once
def _customer_attributes(run_date: date) -> list[Column]:
    signup_date = F.col("signup_date")
    return [
        age_group(F.col("age")).alias("age_group"),
        tenure_days(signup_date, run_date).alias("tenure_days"),
        extract_year(signup_date).alias("customer_since_year"),
    ]


def build_dim_customers(
    customers: DataFrame, run_date: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop contact details from cleaned customers and add age group, tenure as of the run date and signup year."""
    profile_cols = ("customer_id", "name", "city", "segment", "age", "signup_date")
    return customers.select(*profile_cols, *_customer_attributes(run_date), *keep)


@built_once
def _price_tier() -> Column:
    return price_tier(F.col("sell_price")).alias("price_tier")


def build_dim_products(products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the product dimension by adding a price tier to cleaned products."""
    return products.select(*PRODUCTS.columns, "margin_pct", _price_tier(), *keep)


@built_once
def _calendar_columns() -> dict[str, Column]:
    return calendar_parts(F.col("order_date"))


@built_once
def _amount_columns() -> dict[str, Column]:
    revenue = F.col("revenue")
    return {
        "discount_amount": discount_amount(revenue, F.col("discount")),
        "net_revenue": revenue,
    }


def _join_dimension(
    orders: DataFrame, dimension: DataFrame, join_keys: Sequence[str], **options
) -> DataFrame:
    return lookup(
        orders,
        dimension,
        join_keys,
        spread_by="order_id",
        null_matches_null=True,
        **options,
    )


def build_fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    extra_keys: Sequence[str] = (),
    keys_like: DataFrame | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Enrich cleaned orders with calendar fields, product and customer attributes, and amounts.

    An order appears once per listing of its product, or once with null attributes if there is no match. Joins are
    null-safe. Pass the raw orders as ``keys_like`` to detect hot customer and product keys more cheaply than after
    deduplication. ``scratch`` is passed to ``lookup``. Derived columns are added last, so no join shuffles them.
    """
    segments = customers.select("customer_id", *extra_keys, "segment")
    listings = products.select("product_id", *extra_keys, *PRODUCT_ATTRIBUTES)
    if scratch is not None:
        # Names and prices dominate the catalogue's size. Overestimating this projection would cost a copy of all orders.
        listings = materialize_for_size_stats(listings, scratch)
    facts = orders
    for dimension, key in ((segments, "customer_id"), (listings, "product_id")):
        facts = _join_dimension(
            facts, dimension, [key, *extra_keys], keys_like=keys_like, scratch=scratch
        )
    columns = dict.fromkeys([*orders.columns, *FACT_DERIVED_COLUMNS])
    return facts.withColumns(_calendar_columns() | _amount_columns()).select(
        *map(quoted, columns)
    )


def build_sales(
    orders: DataFrame,
    customers: DataFrame | None,
    products: DataFrame,
    attributes: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Build weighted facts for aggregation, where each row represents ``COPIES`` identical fact rows.

    Only the given product attributes are included, plus the segment if ``customers`` is provided. Listings are counted
    by product and those attributes before the join, so a product listed a million times does not fan out its orders.
    """
    listings = products.groupBy("product_id", *attributes).agg(
        F.count("*").alias(COPIES)
    )
    if not attributes:
        listings = materialize_for_size_stats(listings.filter(f"{COPIES} > 1"))
    sales = _join_dimension(
        orders.withColumns(_calendar_columns()),
        listings,
        ["product_id"],
        keys_like=keys_like,
    )
    if customers is not None:
        sales = _join_dimension(
            sales,
            customers.select("customer_id", "segment"),
            ["customer_id"],
            keys_like=keys_like,
        )
    return sales.withColumns(_amount_columns()).fillna({COPIES: 1})


class Star:
    """The tables derived from one set of deduplicated exports, each planned lazily on first access.

    The median age and the outlier fences each require extra scans of the data. Most queries need neither, so
    ``customers``, ``orders`` and ``sales`` provide the same rows without the columns that depend on them.
    """

    def __init__(
        self, deduplicated: Exports, run_date: date, raw_orders: DataFrame | None = None
    ):
        self.kept, self.run_date = deduplicated, run_date
        self.spark = deduplicated.orders.sparkSession
        self._raw_orders = raw_orders

    @classmethod
    def from_raw(cls, raw: Exports, run_date: date) -> "Star":
        """Deduplicate the raw exports and create a star schema from them."""
        return cls(cleaning.deduplicate(raw), run_date, raw.orders)

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
    ) -> "Star":
        """Create a star schema from the loader's Parquet tables."""
        return cls.from_raw(read_exports(spark, data_dir), run_date)

    @cached_property
    def median_age(self) -> float | None:
        return cleaning.median_age(self.kept.customers)

    @cached_property
    def fences(self) -> Fences:
        return cleaning.revenue_fences(self.kept.orders)

    def with_statistics(self) -> "Star":
        """Precompute the median age and the outlier fences concurrently."""
        run_concurrently(self.spark, [lambda: self.median_age, lambda: self.fences])
        return self

    @cached_property
    def customers(self) -> DataFrame:
        """Cleaned customers before age imputation."""
        return cleaning.normalize_customers(self.kept.customers)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.tidy_products(self.kept.products)

    @cached_property
    def orders(self) -> DataFrame:
        """Cleaned orders without the outlier flag."""
        return cleaning.tidy_orders(self.kept.orders)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return cleaning.fill_ages(self.customers, self.median_age).drop(*LOADER_COLUMNS)

    @cached_property
    def clean_products(self) -> DataFrame:
        return self.products.drop(*LOADER_COLUMNS)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.flag_outliers(self.orders, self.fences).drop(*LOADER_COLUMNS)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return build_dim_customers(self.clean_customers, self.run_date)

    @cached_property
    def dim_products(self) -> DataFrame:
        return build_dim_products(self.products)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.facts_through(None)

    def facts_through(self, scratch: str | None) -> DataFrame:
        """Build the facts, staging large dimension joins in ``scratch``, which must exist while the result is read."""
        return build_fact_orders(
            self.clean_orders,
            self.customers,
            self.dim_products,
            (),
            self._raw_orders,
            scratch,
        )

    def sales(self, *optional_cols: str) -> DataFrame:
        """Return weighted facts, including category, price_tier, segment and is_outlier only when requested."""
        orders = self.clean_orders if "is_outlier" in optional_cols else self.orders
        customers = self.customers if "segment" in optional_cols else None
        attributes = [name for name in PRODUCT_ATTRIBUTES if name in optional_cols]
        return build_sales(
            orders, customers, self.dim_products, attributes, self._raw_orders
        )
