SELECT
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    round((sum(amount) * 100)::DOUBLE / count(amount)) / 100 AS avg_order_value,
    sum(quantity)::BIGINT AS total_units
FROM $delivered_facts
