SELECT shop_id, period,
    arg_min(file_id, file_name) FILTER (lens = 'mom') AS mom_file_id,
    arg_min(file_id, file_name) FILTER (lens = 'yoy') AS yoy_file_id,
    coalesce(mom_file_id, yoy_file_id) AS main_file_id,
    count(*) - count(DISTINCT lens) AS unused_files,
    period = max(period) OVER (PARTITION BY shop_id) AS is_latest
FROM workbook_validation
WHERE status = 'valid'
GROUP BY shop_id, period
