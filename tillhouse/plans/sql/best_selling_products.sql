SELECT
    first(p.product_name ORDER BY p.product_name NULLS FIRST, p.category NULLS FIRST) AS product_name,
    first(p.category ORDER BY p.product_name NULLS FIRST, p.category NULLS FIRST) AS category,
    sum(quantity)::BIGINT AS units_sold,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts JOIN $dim_products p USING (product_id)
GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT 10
