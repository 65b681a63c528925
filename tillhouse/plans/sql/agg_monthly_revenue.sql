SELECT year_month, count(order_id) AS orders, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM $delivered_facts
WHERE year_month IS NOT NULL
GROUP BY year_month
