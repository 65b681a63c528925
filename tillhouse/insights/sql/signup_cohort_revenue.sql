WITH members AS (
    SELECT customer_id, customer_since_year, count(*) OVER (PARTITION BY customer_since_year) AS cohort_customers
    FROM $dim_customers
    WHERE customer_id IS NOT NULL AND customer_since_year IS NOT NULL
)
SELECT
    customer_since_year, order_year, order_quarter, cohort_customers,
    count(DISTINCT customer_id) AS active_customers,
    100 * count(DISTINCT customer_id) / cohort_customers AS active_pct,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM $delivered_facts JOIN members USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY customer_since_year, order_year, order_quarter, cohort_customers
