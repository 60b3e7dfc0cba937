-- The exact change of every SKU of a run on every lens that the run has.
SELECT shop_id, period, lens, sku, u2, g2, p2,
    coalesce(u2, 0) - coalesce(u1, 0) AS units_delta,
    coalesce(g2, 0) - coalesce(g1, 0) AS gross_delta,
    coalesce(p2, 0) - coalesce(p1, 0) AS profit_delta,
    CASE WHEN u1 > 0 AND u2 > 0 THEN 'continuing' WHEN u2 > 0 THEN 'new' WHEN u1 > 0 THEN 'lapsed'
        ELSE 'absent' END AS status
FROM (SELECT DISTINCT shop_id, period, sku FROM compared_skus)
JOIN run_files USING (shop_id, period)
LEFT JOIN compared_skus USING (shop_id, period, lens, sku)
