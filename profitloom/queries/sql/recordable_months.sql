-- What the history would hold for a valid workbook's own month.
SELECT shop_id, file_id, period, lens, file_name, coalesce(sku_count, 0) AS sku_count,
    coalesce(g, 0)::DOUBLE AS sku_gross, coalesce(p, 0)::DOUBLE AS sku_profit, coalesce(line_count, 0) AS line_count,
    coalesce(null_lines, 0) AS null_lines, channel_profit
FROM workbook_validation
LEFT JOIN (
    SELECT shop_id, file_id, period, count(*) AS sku_count, sum(cents(gross)) AS g, sum(cents(profit)) AS p
    FROM facts
    WHERE active
    GROUP BY ALL
) USING (shop_id, file_id, period)
LEFT JOIN (
    SELECT shop_id, file_id, period, count(*) AS line_count, count(*) - count(amount) AS null_lines,
        max(cents(amount)::DOUBLE) FILTER (line_item = 'Total Profit') AS channel_profit
    FROM lines
    GROUP BY ALL
) USING (shop_id, file_id, period)
WHERE status = 'valid'
