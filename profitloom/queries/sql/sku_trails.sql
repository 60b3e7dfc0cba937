-- Every stored SKU-month with each of the up to six rows before it.
SELECT m.shop_id, m.sku, m.period_start, m.profit AS own_profit, e.profit, e.units, e.profit_margin_pct AS margin,
    row_number() OVER (PARTITION BY m.row_id ORDER BY e.period_start DESC) AS age
FROM sku_period_metrics m
LEFT JOIN sku_period_metrics e ON e.shop_id = m.shop_id AND e.sku = m.sku AND e.period_start < m.period_start
QUALIFY age <= 6
