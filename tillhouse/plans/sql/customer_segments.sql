SELECT c.segment, count(DISTINCT customer_id) AS customers, round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts JOIN $dim_customers c USING (customer_id)
GROUP BY c.segment
ORDER BY c.segment NULLS FIRST
