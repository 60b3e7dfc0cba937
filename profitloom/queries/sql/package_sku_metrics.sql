SELECT shop_id, period, sku, nullif(f.product_name, '') AS name, nullif(f.theme, '') AS theme,
    trunc(f.units)::BIGINT AS units, cents(f.gross)::DOUBLE AS gross, cents(f.profit)::DOUBLE AS profit,
    rounded_ratio(100 * f.profit, f.gross, 100) AS profit_margin_pct, cents(-f.ad_cost)::DOUBLE AS ad_cost,
    cents(f.profit - f.ad_cost)::DOUBLE AS profit_before_ads,
    if(breakeven_roas IS NULL, NULL, rounded_ratio(f.gross, f.profit - f.ad_cost, 100)) AS break_even_roas,
    CASE s.segment WHEN 'TestMore' THEN 'Test More' WHEN 'PauseAds' THEN 'Pause Ads' ELSE s.segment END AS segment
FROM current_facts f
JOIN sku_metrics USING (shop_id, file_id, period, sku)
JOIN sku_segments s USING (shop_id, file_id, period, sku)
