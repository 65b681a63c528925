-- The row-by-row repairs, applied to the relation order_rows that the enclosing statement defines.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(status, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS status
    )
    FROM order_rows
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND order_date[1:4] BETWEEN '1678' AND '2261' THEN try_cast(order_date AS TIMESTAMP) END AS order_date,
    CASE WHEN isnan(discount) THEN NULL WHEN discount < 0 THEN 0 WHEN discount > 1 THEN 1 ELSE discount END AS discount,
    CASE WHEN NOT isnan(revenue) THEN revenue END AS revenue,
    coalesce(shipping_city, 'Unknown') AS shipping_city,
    CASE WHEN status = '' THEN '' ELSE array_to_string(
        [upper(run[1]) || lower(run[2:])
         FOR run IN regexp_extract_all(status, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '') END AS status
)
FROM stripped
