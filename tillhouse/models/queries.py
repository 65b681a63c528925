"""ML jobs on the loader's Parquet tables in ``data_dir``. Jobs with a cut-off date train only on earlier data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import ages, clusters, forecast, recommendations, returns
from tillhouse.plans.star import Star


def learned_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known and predicted age of every customer."""
    star = Star.from_tables(spark, data_dir)
    return ages.impute_ages(star.customers, star.orders).rows


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with purchases to one of five behavioural segments."""
    star = Star.from_tables(spark, data_dir)
    return clusters.customer_clusters(star.orders, star.run_date)


def return_risk_scores(
    spark: SparkSession, data_dir: str, cut_off: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the return probability of each delivered or returned order placed on or after the cut-off."""
    star = Star.from_tables(spark, data_dir)
    return returns.return_risk(star.orders, star.products, cut_off).rows


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = date(2023, 10, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual revenue per category, starting at the cut-off."""
    return forecast.daily_revenue_forecast(
        Star.from_tables(spark, data_dir).sales("category"), cut_off
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = date(2023, 10, 1)
) -> DataFrame:
    """Recommend five new products to each customer with purchases before the cut-off."""
    star = Star.from_tables(spark, data_dir)
    return recommendations.recommend_products(star.orders, star.products, cut_off)
