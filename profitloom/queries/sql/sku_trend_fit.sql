-- Time is counted from the month after the last one, so the intercept is the next profit. Profit is in cents.
WITH placed AS (
    SELECT shop_id, sku, period_start, (profit * 100)::HUGEINT AS y,
        date_diff('month', max(period_start) OVER (PARTITION BY shop_id, sku), period_start) - 1 AS x
    FROM sku_period_metrics
), sums AS (
    SELECT shop_id, sku, count(*) AS points, max(period_start) AS last_period,
        points * sum(x * x) - sum(x) * sum(x) AS xx,
        points * sum(x * y) - sum(x) * sum(y) AS xy,
        points * sum(y * y) - sum(y) * sum(y) AS yy,
        sum(y) * sum(x * x) - sum(x) * sum(x * y) AS intercept
    FROM placed
    GROUP BY shop_id, sku
)
SELECT shop_id, sku, points, last_period, rounded_ratio(xy, 100 * xx, 1000000) AS slope,
    rounded_ratio(intercept, 100 * xx, 1000000) AS next_profit, rounded_ratio(xy * xy, xx * yy, 1000000) AS r_squared
FROM sums
WHERE points >= 3
