WITH fallen AS (
    SELECT m.shop_id, m.sku, m.period_start, m.profit, e.profit AS before,
        row_number() OVER (PARTITION BY m.shop_id, m.sku ORDER BY m.period_start) AS n
    FROM sku_period_metrics m
    JOIN sku_period_metrics e
        ON e.shop_id = m.shop_id AND e.sku = m.sku AND e.period_start = months_after(m.period_start, -1)
    WHERE e.profit > m.profit
)
SELECT shop_id, sku, min(period_start) AS first_fall, max(period_start) AS last_fall, count(*) AS falls,
    arg_min(before, period_start)::DOUBLE AS profit_before, arg_max(profit, period_start)::DOUBLE AS profit_after,
    bool_or(period_start = latest) AS ongoing
FROM fallen
JOIN (SELECT shop_id, max(period_start) AS latest FROM sku_period_metrics GROUP BY ALL) USING (shop_id)
GROUP BY shop_id, sku, months_after(period_start, -n)
HAVING count(*) >= 3
