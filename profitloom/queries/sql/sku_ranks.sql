SELECT shop_id, file_id, period, sku,
    rank() OVER (PARTITION BY shop_id, file_id, period ORDER BY gross DESC) AS rank_by_gross,
    rank() OVER (PARTITION BY shop_id, file_id, period ORDER BY profit DESC) AS rank_by_profit,
    CASE WHEN profit_margin_pct IS NOT NULL THEN
        rank() OVER (PARTITION BY shop_id, file_id, period ORDER BY profit_margin_pct DESC NULLS LAST)
    END AS rank_by_margin
FROM sku_metrics
