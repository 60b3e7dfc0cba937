WITH sold AS (
    SELECT *, sum(-ad_cost) OVER (PARTITION BY shop_id, period) AS spend FROM current_facts WHERE active
), declining AS (
    SELECT shop_id, period, sku
    FROM lens_deltas
    JOIN gates USING (shop_id, period)
    GROUP BY ALL
    HAVING bool_and(profit_delta <= -gate)
), sku_hits AS (
    SELECT *, 'E2' AS rule FROM sold WHERE profit - ad_cost > 0 AND profit <= 0
    UNION ALL
    SELECT *, 'E3' FROM sold SEMI JOIN declining USING (shop_id, period, sku) WHERE spend > 0 AND -5 * ad_cost >= spend
)
SELECT shop_id, period, rule, sku, '' AS lens, (-ad_cost)::DOUBLE AS ad_amount, profit::DOUBLE AS profit_amount,
    CASE WHEN spend > 0 THEN divided(-ad_cost, spend) END AS ad_share
FROM sku_hits
UNION ALL
SELECT shop_id, period, 'E1', 'channel', lens, ad_move::DOUBLE, profit_move::DOUBLE, NULL
FROM profit_changes
JOIN gates USING (shop_id, period)
WHERE ad_move <= -gate AND profit_move <= -gate
