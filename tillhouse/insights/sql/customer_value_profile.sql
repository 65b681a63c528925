WITH profiles AS (
    SELECT
        c.customer_id, segment, tenure_days,
        count(o.row_no) AS orders,
        count(*) FILTER (status = 'Delivered') AS delivered_orders,
        count(*) FILTER (status = 'Returned') AS returned_orders,
        round(coalesce(sum(revenue::DECIMAL(28, 6)) FILTER (status = 'Delivered'), 0), 2)::DOUBLE AS total_spent,
        max(order_date::DATE) FILTER (status = 'Delivered') AS last_order_day
    FROM $dim_customers c LEFT JOIN $tidy_orders o ON c.customer_id = o.customer_id
    WHERE c.customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, DATE '2024-01-02' - last_order_day AS recency_days, rank() OVER (ORDER BY total_spent DESC) AS spend_rank
FROM profiles
