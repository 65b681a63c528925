SELECT
    category,
    count(order_id) AS orders,
    sum(quantity)::BIGINT AS units,
    round(sum(amount), 2)::DOUBLE AS revenue,
    round((sum(amount) * 100)::DOUBLE / count(amount)) / 100 AS avg_order_value
FROM $delivered_facts
GROUP BY category
ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
