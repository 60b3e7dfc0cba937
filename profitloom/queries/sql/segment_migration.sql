SELECT c.shop_id, c.period, c.lens, coalesce(b.segment, 'Inactive') AS from_segment,
    coalesce(a.segment, 'Inactive') AS to_segment, count(*) AS skus,
    sum(coalesce(p2, 0) - coalesce(p1, 0))::DOUBLE AS profit_delta
FROM compared_skus c
JOIN run_files r USING (shop_id, period, lens)
LEFT JOIN sku_segments b
    ON b.shop_id = c.shop_id AND b.file_id = r.file_id AND b.period = r.baseline_period AND b.sku = c.sku
LEFT JOIN sku_segments a
    ON a.shop_id = c.shop_id AND a.file_id = r.main_file_id AND a.period = c.period AND a.sku = c.sku
GROUP BY ALL
