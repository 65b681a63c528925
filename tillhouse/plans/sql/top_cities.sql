SELECT city, round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts JOIN $dim_customers USING (customer_id)
GROUP BY city
ORDER BY revenue DESC NULLS LAST, city NULLS FIRST
LIMIT 10
