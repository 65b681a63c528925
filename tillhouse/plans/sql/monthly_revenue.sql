SELECT year_month, count(order_id) AS orders, round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts
GROUP BY year_month
ORDER BY year_month NULLS FIRST
