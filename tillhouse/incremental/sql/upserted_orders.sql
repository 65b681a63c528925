WITH stored AS $clean_orders,
winners AS (
    WITH order_rows AS (
        SELECT * EXCLUDE (update_no, updated_at)
        FROM order_updates
        WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_no DESC) = 1
    )
    SELECT o.*, CASE WHEN revenue < lower_fence OR revenue > upper_fence THEN 1 ELSE 0 END AS is_outlier
    FROM $tidy_order_rows o, $revenue_fences
)
SELECT *, if(order_id IN (SELECT order_id FROM stored), 'updated', 'inserted') AS change_kind FROM winners
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN winners USING (order_id)
