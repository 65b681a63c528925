WITH needs (file_name, needed_by, column_names) AS (VALUES
    ('customers.csv', 'ingest', ['customer_id', 'name', 'email', 'city', 'segment', 'signup_date']),
    ('customers.csv', 'cleaning', ['age']),
    ('products.csv', 'ingest', ['product_id', 'product_name', 'category', 'cost_price', 'sell_price']),
    ('products.csv', 'cleaning', ['brand']),
    ('orders.csv', 'ingest', ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'revenue', 'status']),
    ('orders.csv', 'cleaning', ['discount', 'shipping_city']),
    ('orders.csv', 'report', ['channel'])
),
expected AS (
    SELECT folder, file_name, unnest(column_names) AS column_name, needed_by
    FROM (SELECT DISTINCT folder FROM csv_records), needs
)
SELECT expected.*, names IS NOT NULL AS file_present
FROM expected LEFT JOIN (SELECT * FROM $csv_fields WHERE is_header) USING (folder, file_name)
WHERE names IS NULL OR NOT list_contains(names, column_name)
