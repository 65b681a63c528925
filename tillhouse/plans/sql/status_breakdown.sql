SELECT status, count(order_id) AS orders, round(sum(net_revenue::DECIMAL(28, 6)), 2)::DOUBLE AS revenue
FROM $fact_orders
GROUP BY status
ORDER BY orders DESC, status NULLS FIRST
