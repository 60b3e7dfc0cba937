WITH earliest AS (
    SELECT shop_id, period, lens, landed_at, file_name
    FROM named_files
    WHERE name_fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id, period, lens ORDER BY landed_at, file_name) = 1
), awaited AS (
    SELECT *, first_landed_at + INTERVAL 240 HOUR AS due_at, unnest(['mom', 'yoy']) AS lens
    FROM stream_workbook_arrivals
)
SELECT shop_id, period, lens AS missing_lens, first_landed_at, due_at,
    if(landed_at IS NULL, 'open', 'cleared') AS status, paired_at AS cleared_at, file_name AS cleared_by
FROM awaited
LEFT JOIN earliest USING (shop_id, period, lens)
WHERE due_at < (SELECT max(landed_at) FROM landed_files) AND (landed_at IS NULL OR landed_at > due_at)
