WITH sides AS (
    SELECT shop_id, period, theme, 'now' AS side, gross AS g, profit AS p FROM current_facts WHERE active
    UNION ALL
    SELECT shop_id, period, theme1, lens, g1, p1 FROM compared_skus WHERE u1 > 0
), themes AS (
    SELECT shop_id, period, coalesce(theme, '(none)') AS theme, count(*) FILTER (side = 'now') AS active_skus,
        sum(if(side = 'now', g, 0)) AS g, sum(if(side = 'now', p, 0)) AS p,
        sum(if(side = 'mom', p, 0)) AS mom, sum(if(side = 'yoy', p, 0)) AS yoy
    FROM sides
    GROUP BY 1, 2, 3
)
SELECT shop_id, period, theme, active_skus, g::DOUBLE AS gross, p::DOUBLE AS profit, divided(100 * p, g) AS margin_pct,
    divided(g, run_gross) AS gross_share,
    if(mom_file_id IS NULL, NULL, p - mom)::DOUBLE AS profit_delta_mom,
    if(yoy_file_id IS NULL, NULL, p - yoy)::DOUBLE AS profit_delta_yoy
FROM (SELECT *, sum(g) OVER (PARTITION BY shop_id, period) AS run_gross FROM themes)
JOIN lens_pairing USING (shop_id, period)
