SELECT order_year, order_quarter, round(sum(amount), 2)::DOUBLE AS quarterly_revenue
FROM $delivered_facts
GROUP BY ALL
ORDER BY order_year NULLS FIRST, order_quarter
