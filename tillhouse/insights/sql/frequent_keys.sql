SELECT column_name, key_value, count(*) AS row_estimate
FROM (UNPIVOT (SELECT customer_id, product_id FROM raw_orders) ON COLUMNS(*) INTO NAME column_name VALUE key_value)
GROUP BY ALL
HAVING count(*) * 200 >= (SELECT count(*) FROM raw_orders)
