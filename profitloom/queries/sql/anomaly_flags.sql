-- Every flag of the close, without its wording.
WITH raised AS (
    SELECT shop_id, period, rule, sku, '' AS detail, 'trend' AS category, 'high' AS severity, 'down' AS direction
    FROM flag_profit_decline
    UNION ALL
    SELECT shop_id, period, 'B', sku, '', 'trend', 'medium', 'diverging' FROM structural_movers
    UNION ALL
    SELECT shop_id, period, rule, sku, lens, 'margin', 'medium', 'down' FROM flag_margin_erosion
    UNION ALL
    SELECT shop_id, period, rule, sku, lens, 'ad', if(rule = 'E1', 'medium', 'high'), 'down' FROM flag_ad_efficiency
    UNION ALL
    SELECT shop_id, period, 'F', sku, '', 'margin', severity, NULL FROM flag_high_gross_low_margin
    UNION ALL
    SELECT shop_id, period, 'G', sku, component, 'data_integrity', 'medium', NULL FROM cost_errors
)
SELECT * FROM raised
UNION ALL
SELECT shop_id, period, 'H', sku, '', 'caution', 'low', NULL
FROM current_facts
SEMI JOIN (SELECT * FROM raised WHERE rule NOT IN ('D1', 'E1')) USING (shop_id, period, sku)
WHERE active AND units < 10
