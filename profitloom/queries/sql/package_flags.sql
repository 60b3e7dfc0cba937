-- The flags as a package lists them, without their evidence.
SELECT shop_id, period, rule, sku, detail,
    CASE rule[1]
        WHEN 'A' THEN 'both_lenses_down'
        WHEN 'B' THEN 'lens_divergence'
        WHEN 'C' THEN 'quiet_yoy_decline'
        WHEN 'D' THEN 'profit_margin_drop'
        WHEN 'E' THEN 'ad_efficiency'
        WHEN 'F' THEN 'high_gross_low_margin'
        WHEN 'G' THEN 'cost_setup_error'
        WHEN 'H' THEN 'low_volume_caution'
    END AS kind,
    severity, if(active AND rule NOT IN ('D1', 'E1'), theme, NULL) AS theme,
    CASE WHEN rule IN ('A', 'B', 'C') THEN 'mom,yoy' WHEN rule = 'D2' THEN detail ELSE '' END AS lenses,
    if(shop_id IN (SELECT shop_id FROM noted_shops), 'see report_context.md', 'no logged event') AS suggested_context
FROM anomaly_flags
LEFT JOIN current_facts USING (shop_id, period, sku)
