"""Generate synthetic exports of any size with typical data quality issues.

Values are deterministic: each is derived from a hash of the seed and the row's serial number.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.functions.numbers import nan_to_null, round_even
from tillhouse.operators.ordering import with_row_number
from tillhouse.parallel import run_concurrently
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, ROW_NO, STATUSES, Layout
from tillhouse.sources.csv_exports import load_csv
from tillhouse.sources.csv_sinks import write_new_csv
from tillhouse.sources.files import Files
from tillhouse.synthetic.faults import inject_duplicates, inject_values

log = logging.getLogger(__name__)

SEED = 42
ROWS_PER_FILE = 2_000_000

# Values sampled for the categorical columns. Cities and brands are fictional.
CITIES = (
    "Ashmere",
    "Brindleford",
    "Caldwick",
    "Dunhollow",
    "Eastmarch",
    "Fenbridge",
    "Greywater",
    "Holmstead",
    "Ivelport",
    "Kestrel Bay",
)
BRANDS = (
    "Alderline",
    "Boxhaven",
    "Corvane",
    "Dewmark",
    "Elmtide",
    "Farrowick",
    "Glintwell",
    "Hearthen",
)
SEGMENTS = ("Consumer", "Corporate", "Home Office")
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Books",
    "Home & Kitchen",
    "Sports",
    "Beauty",
    "Toys",
    "Automotive",
)
CHANNELS = ("Website", "Mobile App", "In-Store", "Phone")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "UPI", "Net Banking", "COD")


def _generate_serials(spark: SparkSession, size: int) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-size // ROWS_PER_FILE)
    )
    return spark.range(1, size + 1, numPartitions=num_partitions).toDF("serial")


def generate_customers(spark: SparkSession, size: int, seed: int = SEED) -> DataFrame:
    """Generate customers with 3% invalid emails, 6% null phone numbers, 4% null ages and 2% duplicated rows."""
    rng = RowRandomGenerator(F.col("serial"), seed)
    customers = _generate_serials(spark, size).withColumns(
        {
            "customer_id": F.format_string("C%04d", "serial"),
            "name": F.concat(F.lit("Customer_"), "serial"),
            "email": F.concat(F.lit("user"), "serial", F.lit("@example.com")),
            "phone": rng.whole("phone", 9_000_000_000, 9_999_999_999).cast("string"),
            "city": rng.choice("city", CITIES),
            "segment": rng.choice("segment", SEGMENTS),
            "age": rng.whole("age", 18, 69).cast("double"),
            "signup_date": rng.day("signup_date", date(2020, 1, 1), date(2023, 12, 31)),
        }
    )
    for column, value, rate in (
        ("email", "not-an-email", 0.03),
        ("phone", None, 0.06),
        ("age", None, 0.04),
    ):
        customers = inject_values(
            customers, column, value, rate, seed, identity="serial"
        )
    return inject_duplicates(customers, 0.02, seed, identity="serial").select(
        CUSTOMERS.columns
    )


def generate_products(spark: SparkSession, size: int, seed: int = SEED) -> DataFrame:
    """Generate products priced at cost times a markup; 5% have a zero price and one in nine has a null brand."""
    rng = RowRandomGenerator(F.col("serial"), seed)
    category = rng.choice("category", CATEGORIES)
    cost = round_even(rng.between("cost_price", 50, 5000))
    products = _generate_serials(spark, size).withColumns(
        {
            "product_id": F.format_string("P%03d", "serial"),
            "product_name": F.concat(category, F.lit("_Product_"), "serial"),
            "category": category,
            "brand": rng.choice("brand", (*BRANDS, None)),
            "cost_price": cost,
            "sell_price": round_even(cost * rng.between("markup", 1.1, 2.5)),
        }
    )
    return inject_values(
        products, "sell_price", 0.0, 0.05, seed, identity="serial"
    ).select(PRODUCTS.columns)


def _number_keys(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the rows with a non-null key, numbered from 1 in ``<key>_no``, and their count."""
    df = with_row_number(df.filter(F.isnotnull(key)), [key], f"{key}_no")
    return df, df.count()


def generate_orders(
    customers: DataFrame, products: DataFrame, size: int, seed: int = SEED
) -> DataFrame:
    """Generate orders for the given raw customers and products; 0.4% share one invalid discount and 1% are duplicated.

    Distinct ids are indexed in sorted order. Each order samples a customer index and a product index, which joins
    resolve to ids, so neither table has to fit on one machine. Duplicate products use their last listed price.
    """
    spark = customers.sparkSession
    customer_ids = customers.select("customer_id").distinct()
    prices = products.groupBy("product_id").agg(
        F.max_by(nan_to_null("sell_price"), ROW_NO).alias("price")
    )
    (customer_lookup, customer_count), (product_lookup, product_count) = (
        run_concurrently(
            spark,
            [
                lambda: _number_keys(customer_ids, "customer_id"),
                lambda: _number_keys(prices, "product_id"),
            ],
        )
    )

    rng = RowRandomGenerator(F.col("serial"), seed)
    # Sample the indexes inside the join conditions to avoid shuffling them along with the serial numbers.
    customer_condition = rng.whole("customer_id", 1, customer_count) == F.col(
        "customer_id_no"
    )
    product_condition = rng.whole("product_id", 1, product_count) == F.col(
        "product_id_no"
    )
    order_columns = {
        "order_id": F.format_string("O%05d", "serial"),
        "order_date": rng.day("order_date", date(2022, 1, 1), date(2024, 1, 1)),
        "quantity": rng.whole("quantity", 1, 9),
        "discount": round_even(rng.between("discount", 0, 0.4)),
        "shipping_city": rng.choice("shipping_city", (*CITIES, None)),
        "status": rng.choice("status", STATUSES),
        "channel": rng.choice("channel", CHANNELS),
        "payment_method": rng.choice("payment_method", PAYMENT_METHODS),
    }
    orders = (
        _generate_serials(spark, size)
        .join(customer_lookup, customer_condition)
        .join(product_lookup, product_condition)
    )
    invalid_discount = round_even(
        RowRandomGenerator(F.lit(0), seed).between("impossible discount", 1.5, 3)
    )
    orders = inject_values(
        orders.withColumns(order_columns),
        "discount",
        invalid_discount,
        0.004,
        seed,
        identity="serial",
    )
    orders = orders.withColumn(
        "revenue", round_even(F.expr("price * quantity * (1 - discount)"))
    )
    return inject_duplicates(orders, 0.01, seed, identity="serial").select(
        ORDERS.columns
    )


def write_missing_exports(
    spark: SparkSession,
    input_dir: str,
    customers: int,
    products: int,
    orders: int,
    seed: int = SEED,
    compression: str | None = None,
) -> None:
    """Generate any of the three CSV exports missing from ``input_dir`` at the given sizes. Existing ones are kept."""
    files = Files(spark)

    def write_if_missing(layout: Layout, generate: Callable[[], DataFrame]) -> None:
        if not files.exists(f"{input_dir}/{layout.file_name}"):
            log.info(
                "Generated %s",
                write_new_csv(generate(), input_dir, layout.file_name, compression),
            )

    def generate_orders_from_exports() -> DataFrame:
        customers_df = load_csv(spark, input_dir, CUSTOMERS)
        products_df = load_csv(spark, input_dir, PRODUCTS)
        return generate_orders(customers_df, products_df, orders, seed)

    write_if_missing(CUSTOMERS, lambda: generate_customers(spark, customers, seed))
    write_if_missing(PRODUCTS, lambda: generate_products(spark, products, seed))
    write_if_missing(ORDERS, generate_orders_from_exports)
