WITH sums AS (
    SELECT shop_id, period, count(*) FILTER (active) AS advertised_skus, sum(-ad_cost) FILTER (active) AS spend,
        first(sku ORDER BY ad_cost, sku) FILTER (active) AS top_sku, max(-ad_cost) FILTER (active) AS top_spend,
        sum(if(segment IN ('PauseAds', 'Fix', 'Deprioritize'), -ad_cost, 0)) AS weak,
        sum(if(active, 0, -ad_cost)) AS idle
    FROM current_facts
    LEFT JOIN sku_segments USING (shop_id, file_id, period, sku)
    WHERE ad_cost < 0
    GROUP BY ALL
)
SELECT shop_id, period, advertised_skus, spend::DOUBLE AS ad_spend, top_sku, divided(top_spend, spend) AS top_share,
    divided(weak, spend) AS weak_share, idle::DOUBLE AS idle_spend
FROM sums
WHERE advertised_skus > 0
