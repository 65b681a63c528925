WITH categories AS (SELECT category, round(sum(amount), 2) AS total FROM $delivered_facts GROUP BY category)
SELECT category, total::DOUBLE AS revenue, 100 * total::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS share_pct
FROM categories
