SELECT c.period_start, c.line_item, count(c.amount) AS shops, sum(c.amount)::DOUBLE AS total,
    count(c.amount - m.amount) AS mom_shops, sum(c.amount - m.amount)::DOUBLE AS mom_change,
    count(c.amount - y.amount) AS yoy_shops, sum(c.amount - y.amount)::DOUBLE AS yoy_change
FROM channel_period_metrics c
LEFT JOIN channel_period_metrics m
    ON m.shop_id = c.shop_id AND m.line_item = c.line_item AND m.period_start = months_after(c.period_start, -1)
LEFT JOIN channel_period_metrics y
    ON y.shop_id = c.shop_id AND y.line_item = c.line_item AND y.period_start = months_after(c.period_start, -12)
GROUP BY ALL
