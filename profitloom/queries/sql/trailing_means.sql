WITH sums AS (
    SELECT shop_id, sku, period_start, count(profit) AS n6, sum(profit) AS p6, sum(units) AS u6,
        count(margin) AS k6, sum(margin) AS m6,
        count(profit) FILTER (age <= 3) AS n3, sum(profit) FILTER (age <= 3) AS p3,
        count(margin) FILTER (age <= 3) AS k3, sum(margin) FILTER (age <= 3) AS m3
    FROM sku_trails
    GROUP BY ALL
)
SELECT shop_id, sku, period_start, n6 AS prior_rows, divided(p3, n3) AS profit_avg_3, divided(p6, n6) AS profit_avg_6,
    divided(u6, n6) AS units_avg_6, divided(m3, k3) AS margin_avg_3, divided(m6, k6) AS margin_avg_6
FROM sums
