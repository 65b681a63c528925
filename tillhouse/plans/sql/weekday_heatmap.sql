SELECT day_of_week, order_month, round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts
GROUP BY ALL
