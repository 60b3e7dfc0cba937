SELECT shop_id, period, sku, if(profit_margin_pct < 0 OR profit <= 0, 'high', 'medium') AS severity, gross, profit,
    profit_margin_pct AS margin_pct, gross_p75, margin_p25
FROM sku_metrics
JOIN segment_thresholds USING (shop_id, file_id, period)
SEMI JOIN current_facts USING (shop_id, file_id, period, sku)
WHERE gross >= gross_p75 AND profit_margin_pct < margin_p25
