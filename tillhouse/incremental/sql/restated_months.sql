WITH sides AS (
    SELECT 'before' AS side, * FROM $clean_orders
    UNION ALL SELECT 'after', * EXCLUDE (change_kind) FROM $upserted_orders
),
months AS (
    SELECT
        strftime(order_date, '%Y-%m') AS year_month,
        count(order_id) FILTER (side = 'before') AS orders_before,
        coalesce(sum(revenue::DECIMAL(28, 6)) FILTER (side = 'before'), 0) AS total_before,
        count(order_id) FILTER (side = 'after') AS orders_after,
        coalesce(sum(revenue::DECIMAL(28, 6)) FILTER (side = 'after'), 0) AS total_after
    FROM sides o LEFT JOIN $dim_products p ON o.product_id IS NOT DISTINCT FROM p.product_id
    WHERE status = 'Delivered' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    year_month,
    orders_before, round(total_before, 2)::DOUBLE AS revenue_before,
    orders_after, round(total_after, 2)::DOUBLE AS revenue_after,
    round(total_after - total_before, 2)::DOUBLE AS revenue_change
FROM months
