WITH kept AS $tidy_orders,
entries AS (
    SELECT 'duplicate' AS bucket, if(isnan(revenue), NULL, revenue) AS revenue
    FROM raw_orders ANTI JOIN kept USING (row_no)
    UNION ALL
    SELECT
        CASE WHEN status IS DISTINCT FROM 'Delivered' THEN 'not_delivered'
             WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'unknown_product'
             WHEN (product_id IN (SELECT product_id FROM $clean_products)) IS NOT TRUE THEN 'dropped_product'
             WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'unknown_customer'
             WHEN order_date IS NULL THEN 'no_date'
             ELSE 'complete' END,
        revenue
    FROM kept
    UNION ALL
    SELECT 'fan_out', net_revenue FROM $delivered_facts QUALIFY row_number() OVER (PARTITION BY order_id) > 1
)
SELECT b.bucket, count(e.bucket) AS row_count, coalesce(sum(revenue::DECIMAL(28, 6)), 0)::DOUBLE AS revenue
FROM unnest(['duplicate', 'not_delivered', 'unknown_product', 'dropped_product', 'unknown_customer', 'no_date',
             'complete', 'fan_out']) b (bucket)
LEFT JOIN entries e ON b.bucket = e.bucket
GROUP BY b.bucket
