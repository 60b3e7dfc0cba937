WITH recorded AS (
    SELECT r.* FROM run_files r SEMI JOIN run_history h ON h.shop_id = r.shop_id AND h.period_start = r.baseline_period
), sides AS (
    SELECT r.shop_id, r.period, lens, sku, baseline_period, 1 AS side, trunc(units) AS u, cents(gross) AS g,
        cents(profit) AS p
    FROM recorded r
    JOIN facts f ON f.shop_id = r.shop_id AND f.file_id = r.file_id AND f.period = r.baseline_period AND f.active
    UNION ALL
    SELECT r.shop_id, r.period, lens, sku, baseline_period, -1, -units, -gross, -profit
    FROM recorded r
    JOIN sku_period_metrics m ON m.shop_id = r.shop_id AND m.period_start = r.baseline_period
)
SELECT shop_id, period, lens, sku, baseline_period,
    CASE sum(side) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'restated' END AS change,
    sum(u)::BIGINT AS units_change, sum(g)::DOUBLE AS gross_change, sum(p)::DOUBLE AS profit_change
FROM sides
GROUP BY ALL
HAVING sum(side) <> 0 OR sum(u) <> 0 OR sum(g) <> 0 OR sum(p) <> 0
