SELECT shop_id, file_id, file_name,
    CASE
        WHEN status <> 'valid' THEN status
        WHEN h.file_id IS NULL THEN 'missing_sheet'
        WHEN header_row IS NULL THEN 'no_header'
        WHEN missing_required <> '' THEN 'missing_column'
        WHEN undated > 0 THEN 'bad_date_range'
        WHEN headed IS NOT TRUE THEN 'no_summary_header'
        ELSE 'loaded'
    END AS outcome,
    if(outcome = 'loaded', coalesce(f.n, 0), NULL) AS fact_count,
    if(outcome = 'loaded', coalesce(l.n, 0), NULL) AS line_count,
    if(outcome = 'loaded', coalesce(q.n, 0), NULL) AS quality_count
FROM workbook_validation
LEFT JOIN header_discovery h USING (shop_id, file_id)
LEFT JOIN (
    SELECT shop_id, file_id, count(sku) AS undated FROM dated_rows WHERE period IS NULL GROUP BY ALL
) USING (shop_id, file_id)
LEFT JOIN (
    SELECT shop_id, file_id, list_max([len(month_ranges(c)) FOR c IN cells]) > 0 AS headed
    FROM sheet_rows
    WHERE sheet = 'Summary' AND row_idx = 0
) USING (shop_id, file_id)
LEFT JOIN (SELECT shop_id, file_id, count(*) AS n FROM facts GROUP BY ALL) f USING (shop_id, file_id)
LEFT JOIN (SELECT shop_id, file_id, count(*) AS n FROM lines GROUP BY ALL) l USING (shop_id, file_id)
LEFT JOIN (SELECT shop_id, file_id, count(*) AS n FROM quality_rows GROUP BY ALL) q USING (shop_id, file_id)
WHERE status <> 'ignored'
