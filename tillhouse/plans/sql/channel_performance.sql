SELECT channel, count(order_id) AS orders, round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts
GROUP BY channel
ORDER BY revenue DESC NULLS LAST, channel NULLS FIRST
