SELECT shop_id, period AS period_start, last_day(period) AS period_end, file_name AS source_file,
    '1.0.0' AS schema_version, sku_count, sku_gross, sku_profit, line_count, null_lines, channel_profit
FROM recordable_months
JOIN lens_pairing USING (shop_id, period)
JOIN run_preflight USING (shop_id, period)
WHERE file_id = main_file_id AND verdict IN ('ready', 'channel_missing')
