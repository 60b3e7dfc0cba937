WITH recorded AS (
    SELECT shop_id, period, period AS period_start FROM run_preflight WHERE verdict IN ('ready', 'channel_missing')
)
SELECT shop_id, period_start, sku, last_day(period) AS period_end, theme, trunc(f.units)::BIGINT AS units,
    cents(f.gross)::DECIMAL(18, 2) AS gross, cents(f.profit)::DECIMAL(18, 2) AS profit,
    rounded_ratio(100 * f.profit, f.gross, 10000)::DECIMAL(28, 4) AS profit_margin_pct,
    cents(f.ad_cost)::DECIMAL(18, 2) AS ad_cost
FROM current_facts f
JOIN recorded USING (shop_id, period)
WHERE active
UNION ALL
SELECT shop_id, period_start, sku, period_end, theme, units, gross, profit, profit_margin_pct, ad_cost
FROM sku_period_metrics
ANTI JOIN recorded USING (shop_id, period_start)
