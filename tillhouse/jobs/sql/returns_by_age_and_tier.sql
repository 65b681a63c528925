SELECT
    c.age_group, p.price_tier,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(quantity)::BIGINT AS units,
    round(sum(net_revenue::DECIMAL(28, 6)), 2)::DOUBLE AS revenue
FROM $fact_orders JOIN $dim_customers c USING (customer_id) JOIN $dim_products p USING (product_id)
WHERE status = 'Returned'
GROUP BY c.age_group, p.price_tier
