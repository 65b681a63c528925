WITH final_orders AS (SELECT * EXCLUDE (change_kind) FROM $upserted_orders)
SELECT
    o.*,
    year(order_date) AS order_year,
    month(order_date) AS order_month,
    quarter(order_date) AS order_quarter,
    week(order_date) AS order_week,
    dayname(order_date) AS day_of_week,
    strftime(order_date, '%Y-%m') AS year_month,
    p.category,
    p.price_tier,
    c.segment,
    round_even(revenue / (1 - least(discount, 0.9999::DOUBLE)) * discount * 100, 0) / 100 AS discount_amount,
    revenue AS net_revenue
FROM final_orders o
LEFT JOIN $dim_products p ON o.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN $upserted_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
