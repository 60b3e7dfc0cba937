-- What each landed file's name says.
WITH matched AS (
    SELECT *, regexp_extract(
        file_name, '([0-9]{4})[._-]([0-9]{2})[_\s]*vs[_\s]*([0-9]{4})[._-]([0-9]{2})', ['y1', 'm1', 'y2', 'm2']) AS m
    FROM landed_files
), dated AS (
    SELECT *, TRY_CAST(m.y1 || '-' || m.m1 || '-01' AS DATE) AS a, TRY_CAST(m.y2 || '-' || m.m2 || '-01' AS DATE) AS b
    FROM matched
)
SELECT * EXCLUDE (m, a, b), greatest(a, b) AS period, least(a, b) AS baseline_period,
    CASE abs(date_diff('month', a, b)) WHEN 1 THEN 'mom' WHEN 12 THEN 'yoy' END AS lens,
    CASE
        WHEN NOT is_file OR file_name LIKE '~$%' OR file_name LIKE '.%' OR file_name NOT ILIKE '%.xlsm' THEN 'ignored'
        WHEN m.y1 = '' THEN 'no_periods'
        WHEN a IS NULL OR b IS NULL THEN 'bad_month'
        WHEN lens IS NULL THEN 'bad_gap'
    END AS name_fault
FROM dated
