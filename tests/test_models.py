"""Tests for the ML jobs: holdout accuracy, data leakage, and handling of edge-case and empty tables."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    run_sql,
    get_sample_data_dir,
    collect_tuples,
    write_tables,
)
from tillhouse.models import ages, forecast, queries, recommendations, returns
from tillhouse.plans.star import Star
from tillhouse.sql_specs import sql_spec

JULY = date(2023, 7, 1)
OCTOBER = date(2023, 10, 1)


@pytest.fixture(scope="module")
def sample(spark):
    return Star.from_tables(spark, get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def odd(spark, odd_tables):
    return Star.from_tables(spark, odd_tables)


def test_age_imputation_outperforms_median_baseline(sample):
    result = ages.impute_ages(sample.customers, sample.orders)
    pdf = result.rows.toPandas()
    holdout = pdf[pdf.held_out]
    median = pdf[~pdf.held_out].known_age.median()
    assert result.model_error == pytest.approx(
        (holdout.known_age - holdout.predicted_age).abs().mean()
    )
    assert result.median_error == pytest.approx(
        (holdout.known_age - median).abs().mean()
    )
    assert result.model_error < 0.6 * result.median_error


def test_holdout_ages_do_not_leak_into_predictions(odd):
    rows = ages.impute_ages(odd.customers, odd.orders).rows.collect()
    assert len(rows) == odd.customers.where("customer_id IS NOT NULL").count()
    assert all(
        0 < row.predicted_age <= 120 and row.age == (row.known_age or row.predicted_age)
        for row in rows
    )
    is_holdout = F.col("customer_id").isin(
        [row.customer_id for row in rows if row.held_out]
    )
    altered = odd.customers.withColumn(
        "age", F.when(is_holdout, 99.0).otherwise(F.col("age"))
    )
    predictions = ages.impute_ages(altered, odd.orders).rows.select(
        "customer_id", "predicted_age"
    )
    assert_rows_equal(
        predictions, [(row.customer_id, row.predicted_age) for row in rows]
    )


def test_clusters_converge_with_low_inertia(spark):
    pdf = queries.customer_clusters(spark, get_sample_data_dir("sf0.01")).toPandas()
    features = np.column_stack(
        [
            pdf.recency_days,
            np.log1p(pdf.orders),
            np.log1p(pdf.total_spent.clip(lower=0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() > 0.97
    assert ((features - centroids[pdf.cluster_id]) ** 2).sum() < 0.3 * (
        features**2
    ).sum()


def test_clustered_customer_rfm_metrics_match_sql(spark, odd_tables):
    expected_sql = f"""
        SELECT customer_id, DATE '2024-01-02' - max(order_date::DATE), count(*), coalesce(fsum(revenue), 0)
        FROM ({sql_spec("clean_orders")})
        WHERE status = 'Delivered' AND order_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY customer_id"""
    metrics = queries.customer_clusters(spark, odd_tables).drop("cluster_id")
    assert_rows_equal(metrics, run_sql(odd_tables, expected_sql).fetchall())


def test_return_risk_auc_and_calibration(sample):
    result = returns.return_risk(sample.orders, sample.products, JULY)
    pdf = result.rows.toPandas()
    positives = pdf.was_returned.sum()
    negatives = (~pdf.was_returned).sum()
    auc = (
        pdf.risk.rank()[pdf.was_returned].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc > 0.69 and result.area_under_roc == pytest.approx(auc)
    assert pdf.risk.mean() == pytest.approx(pdf.was_returned.mean(), abs=0.02)


def test_holdout_labels_do_not_leak_into_risk_scores(odd):
    scores = collect_tuples(returns.return_risk(odd.orders, odd.products, JULY).rows)
    is_holdout = "order_date >= '2023-07-01' AND status IN ('Delivered', 'Returned') AND order_id IS NOT NULL"
    assert len(scores) == odd.orders.where(is_holdout).count() and all(
        0 <= risk <= 1 for *_, risk in scores
    )
    flipped_status = "IF(status = 'Returned', 'Delivered', 'Returned')"
    flipped_orders = odd.orders.withColumn(
        "status", F.expr(f"IF({is_holdout}, {flipped_status}, status)")
    )
    expected = [
        (order_id, not was_returned, risk) for order_id, was_returned, risk in scores
    ]
    assert_rows_equal(
        returns.return_risk(flipped_orders, odd.products, JULY).rows, expected
    )


def test_return_risk_handles_high_cardinality_categories(spark):
    products = spark.range(40).selectExpr(
        "id AS row_no", "string(id) AS product_id", "string(id) AS category"
    )
    orders = spark.range(2040).selectExpr(
        "string(id) AS order_id",
        "string(id % 40) AS product_id",
        "IF(id < 2000, TIMESTAMP_NTZ '2023-01-01', TIMESTAMP_NTZ '2023-08-01') AS order_date",
        "IF(id % 2 = 0, 'Returned', 'Delivered') AS status",
        *("0D AS discount", "'App' AS channel", "'Card' AS payment_method"),
    )
    rows = returns.return_risk(orders, products, JULY).rows.collect()
    assert len(rows) == 40 and all(
        abs(row.risk - row.was_returned) < 0.05 for row in rows
    )


def test_age_imputation_handles_high_cardinality_segments(spark, odd):
    customers = spark.range(4000).selectExpr(
        "string(id) AS customer_id",
        "string(id % 40) AS segment",
        "20D + id % 40 AS age",
        "CAST(date_add(DATE '2020-01-01', int(id div 40)) AS timestamp_ntz) AS signup_date",
    )
    assert ages.impute_ages(customers, odd.orders.limit(0)).model_error < 0.5


def test_forecast_gives_oldest_sales_nonzero_weight(spark):
    sales = [("Old", datetime(2021, 1, 1), 1e9), ("New", datetime(2023, 9, 30), 1e9)]
    facts = create_df(
        spark, sales, "category string, order_date timestamp_ntz, net_revenue double"
    )
    facts = facts.selectExpr(
        "*", "category AS order_id", "'Delivered' AS status", "1L AS quantity"
    )
    min_forecast = dict(
        collect_tuples(
            forecast.daily_revenue_forecast(facts, OCTOBER)
            .groupBy("category")
            .min("forecast_revenue")
        )
    )
    assert 0 < min_forecast["Old"] < min_forecast["New"] / 1000


class RecommendationOracle:
    def __init__(self, tables):
        query = f"""
            SELECT DISTINCT customer_id, product_id, brand, order_date >= '{OCTOBER}'
            FROM ({sql_spec("clean_orders")})
            JOIN (SELECT product_id, arg_min(brand, row_no) AS brand FROM ({sql_spec("tidy_products")}) GROUP BY ALL)
                USING (product_id)
            WHERE status = 'Delivered' AND order_date IS NOT NULL AND customer_id IS NOT NULL"""
        self.owned = defaultdict(set)
        self.later = set()
        self.brand = {}
        for customer, product, brand, is_holdout in run_sql(tables, query).fetchall():
            self.brand[product] = brand
            if is_holdout:
                self.later.add((customer, product))
            else:
                self.owned[customer].add(product)
        self.buyers = Counter(
            product for products in self.owned.values() for product in products
        )

    def best(self, score_fn):
        """Yield each customer's top five unpurchased products by brute-force scoring of the whole catalogue."""
        for customer, purchased in self.owned.items():
            ranked = sorted(
                (-score_fn(purchased, product), product)
                for product in self.buyers.keys() - purchased
            )
            yield from (
                (customer, rank, product)
                for rank, (_, product) in enumerate(ranked[:5], start=1)
            )


def test_recommendations_outperform_popularity_baseline(spark):
    data_dir = get_sample_data_dir("sf0.01")
    oracle = RecommendationOracle(data_dir)

    def count_hits(recommended):
        return sum(
            (customer, product) in oracle.later for customer, _, product in recommended
        )

    best_sellers = oracle.best(lambda _, product: oracle.buyers[product])
    assert count_hits(
        collect_tuples(queries.product_recommendations(spark, data_dir))
    ) > 1.5 * count_hits(best_sellers)


def test_recommendations_match_brute_force_ranking(
    spark, odd_tables, as_if_large, monkeypatch
):
    oracle = RecommendationOracle(odd_tables)
    brand_purchases = Counter(
        oracle.brand[product] for product in oracle.buyers.elements()
    )

    def score(purchased, product):
        brand = oracle.brand[product]
        loyalty = (
            sum(oracle.brand[other] == brand for other in purchased)
            ** recommendations.LOYALTY_EXPONENT
        )
        affinity = (
            loyalty / brand_purchases[brand]
            + recommendations.PRIOR_PURCHASES / brand_purchases.total()
        )
        return affinity * oracle.buyers[product]

    monkeypatch.setattr(recommendations, "STRIDE", 4)
    assert_rows_equal(
        queries.product_recommendations(spark, odd_tables), oracle.best(score)
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.learned_age_imputation, [("c1", 30, True, None, 30)]),
        (queries.customer_clusters, [("c1", 1, 1, 5, 0)]),
        (queries.return_risk_scores, [("o1", False, None)]),
        (queries.daily_revenue_forecast, []),
        (queries.product_recommendations, []),
    ],
)
def test_models_handle_insufficient_training_data(
    spark, tmp_path, empty_tables, query, expected
):
    tables = write_tables(
        tmp_path,
        raw_customers=[(1, "c1", None, None, None, None, None, 30, "2023-01-02")],
        raw_products=[(1, "p1", None, None, None, 1, 5)],
        raw_orders=[
            (
                1,
                "o1",
                "c1",
                "p1",
                "2024-01-01",
                1,
                0,
                5,
                None,
                "Delivered",
                None,
                None,
                datetime(2024, 1, 1),
            )
        ],
    )
    assert collect_tuples(query(spark, tables)) == expected
    assert collect_tuples(query(spark, empty_tables)) == []
