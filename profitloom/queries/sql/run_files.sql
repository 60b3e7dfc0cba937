-- One row per run and lens that it has.
SELECT r.shop_id, r.period, v.lens, v.baseline_period, v.file_id, v.file_name, f.landed_at, f.sheet_names,
    r.main_file_id
FROM lens_pairing r
JOIN workbook_validation v ON v.shop_id = r.shop_id AND v.file_id IN (r.mom_file_id, r.yoy_file_id)
JOIN landed_files f ON f.file_id = v.file_id
