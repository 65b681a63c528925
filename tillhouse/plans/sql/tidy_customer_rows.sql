-- The row-by-row repairs, applied to the relation customer_rows that the enclosing statement defines.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(city, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS city,
        regexp_replace(segment, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS segment
    )
    FROM customer_rows
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(email, '(?i)[\pL\pN_.+-]+@[\pL\pN_-]+\.[a-z]{2,}\n?') THEN email END AS email,
    CASE WHEN city = '' THEN '' ELSE array_to_string(
        [upper(run[1]) || lower(run[2:])
         FOR run IN regexp_extract_all(city, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '') END AS city,
    CASE WHEN NOT isnan(age) THEN age END AS age,
    CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND signup_date[1:4] BETWEEN '1678' AND '2261' THEN try_cast(signup_date AS TIMESTAMP) END AS signup_date
)
FROM stripped
