SELECT p.price_tier, count(order_id) AS orders, round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts JOIN $dim_products p USING (product_id)
GROUP BY p.price_tier
ORDER BY revenue DESC NULLS LAST, p.price_tier
