SELECT age_group, count(DISTINCT customer_id) AS customers, round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts JOIN $dim_customers USING (customer_id)
GROUP BY age_group
