-- Each package's trend table without its direction.
WITH sold AS (
    SELECT * FROM current_facts WHERE active
), points AS (
    SELECT shop_id, period, sku, period AS month, theme, trunc(f.units) AS units, cents(f.gross) AS gross,
        cents(f.profit) AS profit, rounded_ratio(100 * f.profit, f.gross, 10000) AS margin
    FROM sold f
    UNION ALL
    SELECT shop_id, period, sku, period_start, m.theme, m.units, m.gross, m.profit, m.profit_margin_pct
    FROM sold
    JOIN sku_period_metrics m USING (shop_id, sku)
    WHERE period_start < period
), sums AS (
    SELECT p.*, sum(e.profit) FILTER (e.month >= months_after(p.month, -2)) AS quarter_profit,
        sum(e.units) AS half_year_units, count(*) AS months
    FROM points p
    JOIN points e USING (shop_id, period, sku)
    WHERE e.month BETWEEN months_after(p.month, -5) AND p.month
    GROUP BY ALL
)
SELECT shop_id, period, sku, last_day(month) AS period_end, theme, strftime(month, '%B %Y') AS period_label,
    units::BIGINT AS units, gross::DOUBLE AS gross, profit::DOUBLE AS profit, margin AS profit_margin_pct,
    quarter_profit::DOUBLE AS trailing_3m_profit, divided(half_year_units, months) AS trailing_6m_avg_units
FROM sums
QUALIFY row_number() OVER (PARTITION BY shop_id, period, sku ORDER BY month DESC) <= 6
