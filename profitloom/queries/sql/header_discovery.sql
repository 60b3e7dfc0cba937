WITH headers AS (
    SELECT shop_id, file_id, row_idx AS header_row, [c FOR c IN cells IF trimmed(c) <> ''] AS names
    FROM sheet_rows
    WHERE sheet = 'Profit Margin' AND row_idx < 25
        AND list_has_all([trimmed(c) FOR c IN cells], ['Marketplace SKU', 'Date Range'])
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY shop_id, file_id)
), found AS (
    SELECT shop_id, file_id, header_row, names,
        ['Date Range', 'Marketplace SKU', 'Total Gross Sale', 'Total Profit', 'Total Sold Units'] AS required,
        (SELECT list(line_item) FROM additive_columns) || [
            'Date Range', 'Marketplace SKU', 'Listing ID', 'Product ID', 'Stock ID', 'Product Name', 'Category',
            'Theme', 'Package Type', 'Unit Price', 'Unit Fixed Cost', 'Unit Cogs', 'Unit Freight', 'Unit Customs',
            'Unit Postage', 'Unit Max Profit', 'Unit Net Profit', 'Unit Profit Pct', 'Return Rate'
        ] AS known
    FROM landed_files
    LEFT JOIN headers USING (shop_id, file_id)
    WHERE list_contains(sheet_names, 'Profit Margin')
)
SELECT shop_id, file_id, header_row,
    CASE WHEN names IS NOT NULL THEN
        coalesce(array_to_string([c FOR c IN required IF NOT list_contains(names, c)], '|'), '')
    END AS missing_required,
    CASE WHEN names IS NOT NULL THEN
        coalesce(array_to_string(list_sort(list_distinct([c FOR c IN names IF NOT list_contains(known, c)])), '|'), '')
    END AS unknown_columns
FROM found
