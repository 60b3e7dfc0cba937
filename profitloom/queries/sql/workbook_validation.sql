WITH summary_cells AS (
    SELECT shop_id, file_id, unnest(cells) AS cell FROM sheet_rows WHERE sheet = 'Summary'
), mentioned AS (
    SELECT shop_id, file_id, list(range_period(found)) AS months
    FROM (SELECT shop_id, file_id, unnest(month_ranges(cell)) AS found FROM summary_cells)
    GROUP BY ALL
)
SELECT shop_id, file_id, file_name,
    CASE
        WHEN name_fault IS NOT NULL THEN name_fault
        WHEN list_contains(sheet_names, 'Summary') IS NOT TRUE THEN 'no_summary'
        WHEN list_has_all(months, [f.period, f.baseline_period]) THEN 'valid'
        ELSE 'header_mismatch'
    END AS status,
    if(status = 'valid', f.period, NULL) AS period,
    if(status = 'valid', f.baseline_period, NULL) AS baseline_period,
    if(status = 'valid', f.lens, NULL) AS lens
FROM named_files f
LEFT JOIN mentioned USING (shop_id, file_id)
