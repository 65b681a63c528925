SELECT
    quantile_cont(revenue, 0.25) AS q1,
    quantile_cont(revenue, 0.5) AS median_revenue,
    quantile_cont(revenue, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM $first_orders
WHERE NOT isnan(revenue)
