WITH customers AS (SELECT * EXCLUDE (row_no) REPLACE (if(isnan(age), NULL, age) AS age) FROM raw_customers),
products AS (
    SELECT * EXCLUDE (row_no) REPLACE (
        if(isnan(cost_price), NULL, cost_price) AS cost_price, if(isnan(sell_price), NULL, sell_price) AS sell_price
    )
    FROM raw_products
),
order_rows AS (
    SELECT * EXCLUDE (row_no, received_at) REPLACE (
        if(isnan(discount), NULL, discount) AS discount, if(isnan(revenue), NULL, revenue) AS revenue
    )
    FROM raw_orders
),
wide AS (
    SELECT 'customers' AS table_name, count(*) - count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) - count(COLUMNS(*)) FROM products
    UNION ALL BY NAME SELECT 'orders' AS table_name, count(*) - count(COLUMNS(*)) FROM order_rows
)
SELECT table_name, column_name, null_count, row_count, column_count
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE null_count)
JOIN $export_shapes USING (table_name)
WHERE null_count > 0
