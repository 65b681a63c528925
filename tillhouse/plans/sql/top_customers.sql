SELECT c.name, c.city, c.segment, round(sum(amount), 2)::DOUBLE AS total_spent
FROM $delivered_facts JOIN $dim_customers c USING (customer_id)
GROUP BY customer_id, c.name, c.city, c.segment
ORDER BY total_spent DESC NULLS LAST, customer_id
LIMIT 10
