SELECT order_id, customer_id, f.segment AS old_segment, c.segment AS new_segment, count(*) AS fact_rows
FROM $fact_orders f JOIN $upserted_customers c USING (customer_id)
WHERE f.segment IS DISTINCT FROM c.segment
GROUP BY ALL
