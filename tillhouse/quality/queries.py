"""Data quality checks on the loader's Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.star import Star
from tillhouse.quality import accounts, audits, outliers, repairs
from tillhouse.sources.tables import SNAPSHOT_DATE, read_exports


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw export."""
    return audits.export_shapes(read_exports(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw exports."""
    return audits.export_nulls(read_exports(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and the values repaired or flagged during cleaning."""
    raw = read_exports(spark, data_dir)
    raw_counts = {
        name: df.agg(F.count("*")).scalar() for name, df in raw._asdict().items()
    }
    return audits.cleaning_audit(Star.from_raw(raw, SNAPSHOT_DATE), raw_counts)


def value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value changed during cleaning, with its replacement and occurrence count."""
    return repairs.value_repairs(Star.from_tables(spark, data_dir))


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row dropped during cleaning, with the reason."""
    return repairs.dropped_rows(read_exports(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer, product and order ids, and whether their rows are identical."""
    return audits.duplicate_key_report(read_exports(spark, data_dir))


def star_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and orphaned keys in the star schema."""
    star = Star.from_tables(spark, data_dir)
    return audits.star_key_check(star.sales(), star.customers, star.dim_products)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between raw order revenue and reported revenue by cause."""
    raw = read_exports(spark, data_dir)
    return audits.revenue_reconciliation(raw, Star.from_raw(raw, SNAPSHOT_DATE))


def revenue_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact revenue quartiles and outlier fences."""
    return outliers.revenue_outlier_fences(Star.from_tables(spark, data_dir).orders)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate revenue quartiles and outlier fences with a bounded rank error."""
    return outliers.approx_outlier_fences(Star.from_tables(spark, data_dir).orders)


def iterated_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the outlier rule iteratively until no more values are removed."""
    return outliers.iterated_outlier_fences(Star.from_tables(spark, data_dir).orders)


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outlier counts based on per-category quartiles with those from the global flag."""
    return outliers.category_outliers(
        Star.from_tables(spark, data_dir).sales("category", "is_outlier")
    )


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of flagged outliers on monthly revenue and average order value."""
    return outliers.outlier_impact(
        Star.from_tables(spark, data_dir).sales("is_outlier")
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or phone numbers."""
    return accounts.linked_accounts(Star.from_tables(spark, data_dir).customers)
