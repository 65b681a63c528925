SELECT * EXCLUDE (revenue), net_revenue::DECIMAL(28, 6) AS amount
FROM $fact_orders
WHERE status = 'Delivered'
