SELECT
    year_month,
    count(*) AS fact_rows,
    sum(is_outlier)::BIGINT AS outlier_rows,
    sum(amount)::DOUBLE AS revenue,
    avg(amount) AS avg_order_value,
    (sum(amount) FILTER (is_outlier = 0))::DOUBLE AS regular_revenue,
    avg(amount) FILTER (is_outlier = 0) AS regular_avg_order_value
FROM $delivered_facts
GROUP BY year_month
