-- The data quality report without its wording.
WITH findings AS (
    SELECT shop_id, period, code AS own_code, about_period, severity, amount, row_count FROM quality_sheet_warnings
    UNION ALL
    SELECT shop_id, period, code, coalesce(about_period, period), severity, amount, NULL FROM channel_caveats
)
SELECT shop_id, period,
    CASE own_code
        WHEN 'orders_without_payout' THEN 'unsettled_payouts'
        WHEN 'yoy_unallocated_credit' THEN 'unallocated_credit'
        ELSE own_code
    END AS code,
    about_period, if(severity = 'caution', 'warn', 'info') AS severity, amount, row_count,
    CASE
        WHEN code IN ('unsettled_payouts', 'unsettled_referral_fee') THEN 'current-period margin (optimistic)'
        WHEN code IN ('ad_cost_mapping_gap', 'unmapped_ads') THEN 'SKU-level ad attribution'
        WHEN code = 'canceled_shipping' THEN 'current-period shipping cost'
        WHEN code = 'unmapped_payout' THEN 'payout completeness'
        WHEN code = 'unallocated_credit' THEN 'YoY baseline reconciliation'
        WHEN code = 'yoy_bridge_residual' THEN 'YoY cost bridge reconciliation'
    END AS affects,
    count(*) OVER (PARTITION BY shop_id, period, own_code) AS code_total
FROM findings
