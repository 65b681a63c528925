WITH kept AS $tidy_orders
SELECT
    (SELECT count(revenue) FROM kept) AS value_count,
    *,
    (SELECT count(*) FROM kept WHERE revenue < lower_fence) AS below_count,
    (SELECT count(*) FROM kept WHERE revenue > upper_fence) AS above_count
FROM $revenue_fences
