SELECT r.shop_id, r.period, if(m.shop_id IS NULL, 'new', 'not_complete') AS reason, m.status AS old_status,
    string_agg(f.lens, ',' ORDER BY f.lens) AS lenses, max(f.landed_at) AS ready_at, r.is_latest
FROM lens_pairing r
JOIN run_files f USING (shop_id, period)
LEFT JOIN run_manifest m ON m.shop_id = r.shop_id AND m.period = r.period
WHERE m.status IS DISTINCT FROM 'complete'
GROUP BY ALL
