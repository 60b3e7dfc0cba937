SELECT shop_id, file_id, period, sku, gross, profit, profit_margin_pct,
    CASE
        WHEN profit_before_ads > 0 AND profit <= 0 THEN 'PauseAds'
        WHEN gross >= gross_p75 AND profit_margin_pct >= margin_p50 AND profit > 0 THEN 'Scale'
        WHEN profit_margin_pct >= margin_p75 AND gross < gross_p50 THEN 'TestMore'
        WHEN gross >= gross_p75 AND profit_margin_pct < margin_p25 THEN 'Fix'
        WHEN gross <= gross_p25 AND profit <= 0 THEN 'Deprioritize'
        ELSE 'Steady'
    END AS segment
FROM sku_metrics
JOIN segment_thresholds USING (shop_id, file_id, period)
