SELECT category, coalesce(sum(amount), 0)::DOUBLE AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
FROM $delivered_facts
WHERE category IS NOT NULL
GROUP BY category
