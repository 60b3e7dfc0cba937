WITH centred AS (
    SELECT *, median(profit::DECIMAL(18, 4)) OVER (PARTITION BY shop_id, sku, period_start) AS middle FROM sku_trails
), spreads AS (
    SELECT shop_id, sku, period_start, own_profit, middle, median(abs(profit - middle)) AS spread
    FROM centred
    GROUP BY ALL
    HAVING count(*) = 6
)
SELECT shop_id, sku, period_start, own_profit::DOUBLE AS profit, middle::DOUBLE AS trail_median,
    spread::DOUBLE AS trail_spread, divided(own_profit - middle, spread) AS score
FROM spreads
