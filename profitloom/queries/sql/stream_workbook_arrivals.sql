SELECT shop_id, period, count(*) FILTER (lens = 'mom') AS mom_files, count(*) FILTER (lens = 'yoy') AS yoy_files,
    min(file_name) FILTER (lens = 'mom') AS mom_file, min(file_name) FILTER (lens = 'yoy') AS yoy_file,
    min(landed_at) AS first_landed_at,
    CASE WHEN mom_files > 0 AND yoy_files > 0 THEN
        greatest(min(landed_at) FILTER (lens = 'mom'), min(landed_at) FILTER (lens = 'yoy'))
    END AS paired_at
FROM named_files
WHERE name_fault IS NULL
GROUP BY shop_id, period
