WITH sold AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM $delivered_facts
    GROUP BY product_id
)
SELECT product_id, units, revenue, product_name, category
FROM sold JOIN $dim_products USING (product_id)
ORDER BY revenue DESC, product_id, product_name NULLS FIRST, category NULLS FIRST
LIMIT 10
