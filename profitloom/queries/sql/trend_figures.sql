-- The trend series without its direction.
WITH sums AS (
    SELECT m.row_id, sum(e.profit) FILTER (e.period_start >= months_after(m.period_start, -2)) AS quarter_profit,
        sum(e.units) AS sold, count(*) AS months
    FROM sku_period_metrics m
    JOIN sku_period_metrics e USING (shop_id, sku)
    WHERE e.period_start BETWEEN months_after(m.period_start, -5) AND m.period_start
    GROUP BY ALL
)
SELECT shop_id, sku, period_end, theme, strftime(period_start, '%B %Y') AS period_label, units::BIGINT AS units,
    gross::DOUBLE AS gross, profit::DOUBLE AS profit, profit_margin_pct::DOUBLE AS profit_margin_pct,
    quarter_profit::DOUBLE AS trailing_3m_profit, divided(sold, months) AS trailing_6m_avg_units
FROM sku_period_metrics
JOIN sums USING (row_id)
