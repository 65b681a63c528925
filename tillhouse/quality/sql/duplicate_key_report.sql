WITH keyed AS (
    SELECT 'customers' AS table_name, customer_id AS key_value, row_no,
        [name, email, phone, city, segment, if(isnan(age), NULL, age + 0)::VARCHAR, signup_date] AS content
    FROM raw_customers
    UNION ALL
    SELECT 'products', product_id, row_no,
        [product_name, category, brand, if(isnan(cost_price), NULL, cost_price + 0)::VARCHAR,
         if(isnan(sell_price), NULL, sell_price + 0)::VARCHAR]
    FROM raw_products
    UNION ALL
    SELECT 'orders', order_id, row_no,
        [customer_id, product_id, order_date, quantity::VARCHAR, if(isnan(discount), NULL, discount + 0)::VARCHAR,
         if(isnan(revenue), NULL, revenue + 0)::VARCHAR, shipping_city, status, channel, payment_method]
    FROM raw_orders
)
SELECT table_name, key_value, count(*) AS copies, count(DISTINCT content) AS versions,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1
