WITH expected AS (
    SELECT shop_id, file_id, sheet_names, unnest([
        'Summary', 'Profit Margin', 'Unmapped Ads', 'Canceled Shipping', 'Unmapped Payout', 'Orders Without Payout'
    ]) AS sheet
    FROM named_files
    WHERE name_fault IS DISTINCT FROM 'ignored'
), counted AS (
    SELECT *, CASE
        WHEN list_contains(sheet_names, sheet) IS NOT TRUE THEN NULL
        WHEN sheet = 'Summary' THEN
            (SELECT count(*) FROM sheet_rows r
                WHERE r.shop_id = e.shop_id AND r.file_id = e.file_id AND r.sheet = e.sheet)
        WHEN sheet = 'Profit Margin' THEN
            (SELECT count(*) FROM sku_rows r WHERE r.shop_id = e.shop_id AND r.file_id = e.file_id)
        ELSE (SELECT count(*) FROM quality_rows r
            WHERE r.shop_id = e.shop_id AND r.file_id = e.file_id AND r.sheet = e.sheet)
    END AS data_rows
    FROM expected e
)
SELECT shop_id, file_id, sheet, sheet IN ('Summary', 'Profit Margin') AS required,
    CASE WHEN data_rows IS NULL THEN 'absent' WHEN data_rows = 0 THEN 'empty' ELSE 'filled' END AS state, data_rows
FROM counted
