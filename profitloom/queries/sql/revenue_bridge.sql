-- The two effects are summed as whole multiples of 10^-18.
WITH scaled AS (
    SELECT *, (u1 * 1000000)::HUGEINT AS mu1, (u2 * 1000000)::HUGEINT AS mu2,
        (g1 * 1000000)::HUGEINT AS mg1, (g2 * 1000000)::HUGEINT AS mg2
    FROM compared_skus
), summed AS (
    SELECT shop_id, period, lens, baseline_period,
        coalesce(sum(g2), 0) - coalesce(sum(g1), 0) AS total,
        round(coalesce(sum((mu2 - mu1) * mg1 * 1000000000000 // mu1), 0), -5) AS fine_volume,
        round(coalesce(sum((mg2 * mu1 - mg1 * mu2) * 1000000000000 // mu1), 0), -5) AS fine_price,
        coalesce(sum(g2) FILTER (u1 IS NULL), 0) AS gained,
        coalesce(-sum(g1) FILTER (u2 IS NULL), 0) AS lost
    FROM run_files
    LEFT JOIN scaled USING (shop_id, period, lens)
    GROUP BY ALL
), rounded AS (
    SELECT *, rounded_ratio(fine_volume, 1000000000000, 1)::DECIMAL(24, 0) * 0.000001 AS volume,
        rounded_ratio(fine_price, 1000000000000, 1)::DECIMAL(24, 0) * 0.000001 AS price
    FROM summed
)
SELECT shop_id, period, lens, baseline_period, total::DOUBLE AS total_change, volume::DOUBLE AS volume_effect,
    price::DOUBLE AS price_effect, gained::DOUBLE AS new_effect, lost::DOUBLE AS lapsed_effect,
    (total - volume - price - gained - lost)::DOUBLE AS residual, abs(residual) <= 0.01 AS reconciles
FROM rounded
