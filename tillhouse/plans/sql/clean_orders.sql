SELECT
    o.* EXCLUDE (row_no, received_at),
    CASE WHEN revenue < lower_fence OR revenue > upper_fence THEN 1 ELSE 0 END AS is_outlier
FROM $tidy_orders o, $revenue_fences
