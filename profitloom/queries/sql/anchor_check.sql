WITH totals AS (
    SELECT shop_id, period, lens, coalesce(sum(gross), 0) AS g, coalesce(sum(profit), 0) AS p,
        sum(if(active, gross, 0)) AS ag, sum(if(active, profit, 0)) AS ap, sum(if(active, units, 0)) AS au
    FROM run_files
    LEFT JOIN facts USING (shop_id, file_id, period)
    GROUP BY ALL
), gaps AS (
    SELECT shop_id, period, [y.g - m.g, y.p - m.p, y.ag - m.ag, y.ap - m.ap, y.au - m.au] AS gap
    FROM totals m
    JOIN totals y USING (shop_id, period)
    WHERE m.lens = 'mom' AND y.lens = 'yoy'
)
SELECT shop_id, period,
    CASE WHEN gap IS NULL THEN 'skipped' WHEN list_max([abs(g) FOR g IN gap]) > 0.01 THEN 'mismatch'
        ELSE 'ok' END AS status,
    gap[1]::DOUBLE AS catalog_gross_gap, gap[2]::DOUBLE AS catalog_profit_gap, gap[3]::DOUBLE AS active_gross_gap,
    gap[4]::DOUBLE AS active_profit_gap, gap[5]::DOUBLE AS active_units_gap
FROM lens_pairing
LEFT JOIN gaps USING (shop_id, period)
