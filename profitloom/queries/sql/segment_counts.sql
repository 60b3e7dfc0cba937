WITH wanted AS (
    SELECT shop_id, file_id, period,
        unnest(['PauseAds', 'Scale', 'TestMore', 'Fix', 'Deprioritize', 'Steady']) AS segment
    FROM segment_thresholds
)
SELECT shop_id, file_id, period, segment, count(sku) AS skus,
    coalesce(sum(f.gross), 0)::DOUBLE AS gross, coalesce(sum(f.profit), 0)::DOUBLE AS profit
FROM wanted
LEFT JOIN sku_segments USING (shop_id, file_id, period, segment)
LEFT JOIN facts f USING (shop_id, file_id, period, sku)
GROUP BY ALL
