WITH weeks AS (
    SELECT category, date_trunc('week', order_date)::DATE AS week_start, order_week, coalesce(sum(amount), 0) AS total
    FROM $delivered_facts
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    category, week_start, order_week,
    round(total, 2)::DOUBLE AS revenue,
    round(total - lag(total) OVER (PARTITION BY category ORDER BY week_start), 2)::DOUBLE AS delta
FROM weeks
