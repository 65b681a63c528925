WITH cells AS (
    SELECT 'customers' AS table_name, unnest([
        ['email', r.email, c.email],
        ['city', r.city, c.city],
        ['segment', r.segment, c.segment],
        ['age', if(isnan(r.age), NULL, r.age)::VARCHAR, c.age::VARCHAR],
        ['signup_date', r.signup_date, if(c.signup_date IS NULL, NULL, r.signup_date)]
    ]) AS cell
    FROM $first_customers r JOIN $clean_customers c ON r.customer_id IS NOT DISTINCT FROM c.customer_id
    UNION ALL
    SELECT 'products', ['brand', r.brand, c.brand]
    FROM raw_products r JOIN $tidy_products c USING (row_no)
    UNION ALL
    SELECT 'orders', unnest([
        ['order_date', r.order_date, if(c.order_date IS NULL, NULL, r.order_date)],
        ['discount', if(isnan(r.discount), NULL, r.discount)::VARCHAR, c.discount::VARCHAR],
        ['shipping_city', r.shipping_city, c.shipping_city],
        ['status', r.status, c.status]
    ])
    FROM raw_orders r JOIN $tidy_orders c USING (row_no)
)
SELECT table_name, cell[1] AS column_name, cell[2] AS raw_value, cell[3] AS clean_value, count(*) AS row_count
FROM cells
WHERE cell[2] IS DISTINCT FROM cell[3]
GROUP BY ALL
