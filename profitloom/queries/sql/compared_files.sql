-- The pairs of workbooks that ought to say the same.
SELECT shop_id, period, 'reexport' AS pairing,
    lag(file_id) OVER (PARTITION BY shop_id, period, lens ORDER BY landed_at, file_id) AS old_file_id,
    file_id AS new_file_id
FROM workbook_validation
JOIN landed_files USING (shop_id, file_id)
WHERE status = 'valid'
QUALIFY old_file_id IS NOT NULL
UNION ALL
SELECT shop_id, period, 'anchor', mom_file_id, yoy_file_id
FROM lens_pairing
WHERE mom_file_id IS NOT NULL AND yoy_file_id IS NOT NULL
