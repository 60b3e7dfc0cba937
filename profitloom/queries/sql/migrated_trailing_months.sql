SELECT shop_id, period_start, row_number() OVER (PARTITION BY shop_id ORDER BY period_start) AS month_no,
    sku_count, line_count, units, gross, profit, ad_cost
FROM (
    SELECT *
    FROM history_migration
    WHERE outcome = 'migrated' AND period_start < DATE '2025-09-01'
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY period_start DESC) <= 3
)
