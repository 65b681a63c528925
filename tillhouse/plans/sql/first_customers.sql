SELECT * FROM raw_customers
WHERE row_no IN (SELECT min(row_no) FROM raw_customers GROUP BY customer_id)
