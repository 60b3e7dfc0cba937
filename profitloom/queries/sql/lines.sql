-- The Summary lines of every workbook, as exact decimals.
WITH header_cells AS (
    SELECT shop_id, file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM sheet_rows
    WHERE sheet = 'Summary' AND row_idx = 0
), period_columns AS (
    SELECT shop_id, file_id, range_period(found) AS period, max(place) AS place
    FROM (SELECT *, month_ranges(cell)[1] AS found FROM header_cells)
    WHERE found IS NOT NULL
    GROUP BY ALL
)
SELECT shop_id, file_id, period, trimmed(cells[1]) AS line_item, as_number(cells[place]) AS amount
FROM sheet_rows
JOIN period_columns USING (shop_id, file_id)
WHERE sheet = 'Summary' AND row_idx > 0 AND line_item <> ''
QUALIFY row_idx = max(row_idx) OVER (PARTITION BY shop_id, file_id, period, line_item)
