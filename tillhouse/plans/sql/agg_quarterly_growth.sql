WITH quarters AS (
    SELECT order_year, order_quarter, coalesce(sum(amount), 0) AS total
    FROM $delivered_facts
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year, order_quarter, total::DOUBLE AS quarterly_revenue,
    round_even(((total - lag(total) OVER (ORDER BY order_year, order_quarter)) * 100)::DOUBLE, 0) / 100 AS delta
FROM quarters
