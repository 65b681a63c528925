SELECT
    category, price_tier,
    (grouping(category) + grouping(price_tier))::INTEGER AS level,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts
GROUP BY ROLLUP (category, price_tier)
HAVING count(*) > 0
