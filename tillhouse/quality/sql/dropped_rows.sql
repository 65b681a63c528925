SELECT 'customers' AS table_name, r.row_no, r.customer_id AS key_value, 'duplicate' AS reason, k.row_no AS kept_row_no
FROM raw_customers r JOIN $first_customers k ON r.customer_id IS NOT DISTINCT FROM k.customer_id
WHERE r.row_no <> k.row_no
UNION ALL
SELECT 'products', row_no, product_id, 'non_positive_price', NULL
FROM raw_products ANTI JOIN $tidy_products USING (row_no)
UNION ALL
SELECT 'orders', r.row_no, r.order_id, 'duplicate', k.row_no
FROM raw_orders r JOIN $first_orders k ON r.order_id IS NOT DISTINCT FROM k.order_id
WHERE r.row_no <> k.row_no
