SELECT shop_id, sku, period_start, row_number() OVER (PARTITION BY shop_id, sku ORDER BY period_start) AS point_no,
    period_end, units::BIGINT AS units, gross, profit, profit_margin_pct, ad_cost
FROM (
    SELECT * FROM (
        SELECT * FROM sku_period_metrics QUALIFY row_id = max(row_id) OVER (PARTITION BY shop_id, sku, period_start)
    )
    WHERE period_start < DATE '2025-09-01'
    QUALIFY row_number() OVER (PARTITION BY shop_id, sku ORDER BY period_start DESC) <= 6
)
