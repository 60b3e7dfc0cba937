WITH failures AS (
    SELECT shop_id, period, r.file_name AS failed_file, outcome AS load_outcome
    FROM run_files r
    JOIN ingest_workbooks USING (shop_id, file_id)
    WHERE outcome <> 'loaded'
    QUALIFY lens = min(lens) OVER (PARTITION BY shop_id, period)
)
SELECT shop_id, period,
    CASE
        WHEN failed_file IS NOT NULL THEN 'load_failed'
        WHEN status = 'mismatch' THEN 'anchor_mismatch'
        WHEN gross IS NULL THEN 'channel_missing'
        ELSE 'ready'
    END AS verdict,
    failed_file, load_outcome
FROM anchor_check
LEFT JOIN failures USING (shop_id, period)
LEFT JOIN package_channel_current USING (shop_id, period)
