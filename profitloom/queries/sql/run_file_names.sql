-- The names of each run's files.
SELECT shop_id, period, max(file_name) FILTER (lens = 'mom') AS mom_file,
    max(file_name) FILTER (lens = 'yoy') AS yoy_file
FROM run_files
GROUP BY ALL
