WITH months AS (
    SELECT shop_id, period, max(baseline_period) FILTER (lens = 'mom') AS mom_start,
        max(baseline_period) FILTER (lens = 'yoy') AS yoy_start,
        string_agg(file_name, ' + ' ORDER BY lens) AS source_file
    FROM run_files
    GROUP BY ALL
)
SELECT shop_id, period, strftime(period, '%B %Y') AS period_label, last_day(period) AS period_end,
    strftime(mom_start, '%B %Y') AS mom_label, mom_start, last_day(mom_start) AS mom_end,
    strftime(yoy_start, '%B %Y') AS yoy_label, yoy_start, last_day(yoy_start) AS yoy_end,
    if(yoy_start IS NULL, 'MoM', 'MoM+YoY') AS run_type, source_file, '1.0.0' AS schema_version, 'USD' AS currency
FROM months
