SELECT
    row_number() OVER (
        ORDER BY order_date DESC NULLS LAST, order_id NULLS FIRST, category NULLS FIRST, price_tier NULLS FIRST
    ) AS position,
    *
FROM $fact_orders
QUALIFY position BETWEEN 1001 AND 1050
ORDER BY position
