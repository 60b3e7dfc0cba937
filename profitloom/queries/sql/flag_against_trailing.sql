WITH trail AS (
    SELECT f.shop_id, f.period, f.sku, divided(100 * f.profit, f.gross) AS margin,
        divided(-100 * f.ad_cost, f.gross) AS ad,
        h.period_start, h.profit_margin_pct, if(h.gross > 0, divided(-100 * h.ad_cost, h.gross), NULL) AS stored_ad
    FROM current_facts f
    JOIN gates USING (shop_id, period)
    JOIN sku_period_metrics h ON h.shop_id = f.shop_id AND h.sku = f.sku AND h.period_start < f.period
    WHERE f.active AND f.gross >= gate
    QUALIFY row_number() OVER (PARTITION BY f.shop_id, f.period, f.sku ORDER BY h.period_start DESC) <= 3
), means AS (
    SELECT shop_id, period, sku, margin, ad, count(*) AS trail_rows, sum(profit_margin_pct) AS margin_sum,
        count(profit_margin_pct) AS margins, sum(stored_ad ORDER BY period_start) / count(stored_ad) AS mean_ad
    FROM trail
    GROUP BY ALL
)
SELECT shop_id, period, sku, 'margin' AS measure, margin AS current_pct, divided(margin_sum, margins) AS trailing_pct,
    trail_rows
FROM means
WHERE margin < trailing_pct
UNION ALL
SELECT shop_id, period, sku, 'ad', ad, mean_ad, trail_rows FROM means WHERE round(ad - mean_ad, 12) > 0
