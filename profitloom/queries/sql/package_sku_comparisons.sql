SELECT shop_id, period, lens, sku, nullif(theme2, '') AS theme, cents(after)::DOUBLE AS profit_current,
    cents(after - moved)::DOUBLE AS profit_baseline, cents(moved)::DOUBLE AS profit_delta,
    rounded_ratio(100 * moved, after - moved, 100) AS profit_delta_pct, whole(d.units_delta) AS units_delta,
    if(abs(moved) >= gate, 'material', 'noise') AS materiality
FROM (SELECT *, coalesce(p2, 0) AS after, profit_delta AS moved FROM lens_deltas) d
JOIN gates USING (shop_id, period)
LEFT JOIN compared_skus USING (shop_id, period, lens, sku)
