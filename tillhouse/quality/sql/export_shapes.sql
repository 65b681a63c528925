SELECT 'customers' AS table_name, count(*) AS row_count, 8::BIGINT AS column_count FROM raw_customers
UNION ALL SELECT 'products', count(*), 6 FROM raw_products
UNION ALL SELECT 'orders', count(*), 11 FROM raw_orders
