-- Each run's merged statement, as exact decimals.
SELECT f.shop_id, f.period, l.period AS about_period, l.line_item, l.amount, f.lens AS source_lens
FROM run_files f
JOIN lines l USING (shop_id, file_id)
QUALIFY f.lens = min(f.lens) OVER (PARTITION BY f.shop_id, f.period, l.period)
