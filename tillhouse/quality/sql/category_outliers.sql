WITH judged AS (
    SELECT
        category, is_outlier,
        quantile_cont(revenue, 0.25) OVER (PARTITION BY category) AS q1,
        quantile_cont(revenue, 0.75) OVER (PARTITION BY category) AS q3,
        revenue < q1 - 1.5 * (q3 - q1) OR revenue > q3 + 1.5 * (q3 - q1) AS own
    FROM $fact_orders
    WHERE revenue IS NOT NULL
)
SELECT
    category, count(*) AS value_count, q1, q3,
    count(*) FILTER (own) AS own_outliers,
    count(*) FILTER (is_outlier = 1) AS global_outliers,
    count(*) FILTER (own AND is_outlier = 1) AS both_outliers
FROM judged
GROUP BY category, q1, q3
