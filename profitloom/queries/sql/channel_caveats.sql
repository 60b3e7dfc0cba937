SELECT shop_id, period, code, about_period, amount::DOUBLE AS amount,
    if(code = 'yoy_unallocated_credit', 'info', 'caution') AS severity
FROM (
    SELECT shop_id, period, 'ad_cost_mapping_gap' AS code, about_period, abs(a.amount) - abs(m.amount) AS amount
    FROM merged_lines a
    JOIN merged_lines m USING (shop_id, period, about_period)
    WHERE about_period = period AND a.line_item = 'Total AD Cost' AND m.line_item = 'AD Cost Mapped'
    UNION ALL
    SELECT shop_id, period, 'unsettled_referral_fee', about_period, amount
    FROM merged_lines
    WHERE about_period = period AND line_item = 'Unsettled Referral Fee'
    UNION ALL
    SELECT shop_id, period, 'yoy_unallocated_credit', about_period, amount
    FROM merged_lines
    JOIN run_files USING (shop_id, period)
    WHERE lens = 'yoy' AND about_period = baseline_period AND line_item = 'Unallocated Credit'
    UNION ALL
    SELECT shop_id, period, 'yoy_bridge_residual', NULL, profit_move - explained
    FROM profit_changes
    WHERE lens = 'yoy' AND abs(profit_move - explained) > 1
)
WHERE amount IS NOT NULL
