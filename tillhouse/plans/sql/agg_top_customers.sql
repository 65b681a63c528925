SELECT customer_id, coalesce(sum(amount), 0)::DOUBLE AS total_spent, c.name, c.city, c.segment
FROM $delivered_facts JOIN $dim_customers c USING (customer_id)
GROUP BY ALL
ORDER BY total_spent DESC, customer_id
LIMIT 10
