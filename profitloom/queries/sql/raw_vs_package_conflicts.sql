WITH stated AS (
    SELECT shop_id, period, unnest(['gross', 'profit', 'units']) AS metric,
        unnest(json_extract_string(document, ['$.current.gross', '$.current.profit', '$.current.units'])) AS figure
    FROM (SELECT *, if(json_valid(content), content, '{}') AS document FROM package_files
        WHERE file_name = 'channel_metrics.json')
), witnesses AS (
    SELECT l.shop_id, l.period, first(l.file_id ORDER BY f.landed_at DESC, f.file_name DESC) AS file_id
    FROM lines l
    JOIN workbook_validation v USING (shop_id, file_id)
    JOIN landed_files f USING (shop_id, file_id)
    WHERE v.status = 'valid'
    GROUP BY ALL
)
SELECT shop_id, period, metric, file_id, as_number(figure)::DOUBLE AS package_value, amount::DOUBLE AS raw_value,
    abs(as_number(figure) - amount) > 0.01 AS conflict
FROM stated
JOIN witnesses USING (shop_id, period)
JOIN additive_columns ON column_name = metric
JOIN lines USING (shop_id, file_id, period, line_item)
WHERE conflict IS NOT NULL
