SELECT * FROM raw_orders
WHERE row_no IN (SELECT min(row_no) FROM raw_orders GROUP BY order_id)
