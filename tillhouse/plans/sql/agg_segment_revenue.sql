SELECT segment, coalesce(sum(amount), 0)::DOUBLE AS net_revenue
FROM $delivered_facts
WHERE segment IS NOT NULL
GROUP BY segment
