WITH streamed AS (
    SELECT shop_id, period AS period_start, m.file_name AS source_file, true AS from_stream, sku_count, sku_profit,
        m.line_count
    FROM recordable_months m
    JOIN ingest_workbooks USING (shop_id, file_id)
    WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY shop_id, period ORDER BY lens, m.file_name) = 1
)
SELECT * FROM streamed
UNION ALL
SELECT shop_id, period_start, source_file, false, coalesce(s.n, 0), coalesce(s.profit, 0)::DOUBLE, coalesce(c.n, 0)
FROM run_history
LEFT JOIN (SELECT shop_id, period_start, count(*) AS n, sum(profit) AS profit FROM sku_period_metrics GROUP BY ALL) s
    USING (shop_id, period_start)
LEFT JOIN (SELECT shop_id, period_start, count(*) AS n FROM channel_period_metrics GROUP BY ALL) c
    USING (shop_id, period_start)
ANTI JOIN streamed USING (shop_id, period_start)
