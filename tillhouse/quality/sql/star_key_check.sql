WITH c AS $dim_customers, p AS $dim_products, f AS $fact_orders,
primary_keys (table_name, column_name, key_value) AS (
    SELECT 'dim_customers', 'customer_id', customer_id FROM c
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM p
    UNION ALL SELECT 'fact_orders', 'order_id', order_id FROM f
),
unmatched (column_name, key_value) AS (
    SELECT 'customer_id', customer_id FROM f ANTI JOIN c USING (customer_id)
    UNION ALL SELECT 'product_id', product_id FROM f ANTI JOIN p USING (product_id)
)
SELECT *, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM primary_keys
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_orders', *, if(key_value IS NULL, 'null_key', 'orphan'), count(*)
FROM unmatched
GROUP BY column_name, key_value
