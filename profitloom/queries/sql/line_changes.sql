-- Every additive Summary line of every run and lens, now and in the baseline.
WITH wanted AS (
    SELECT *, unnest((SELECT list({'line_no': line_no, 'line_item': line_item}) FROM additive_columns),
        recursive := true)
    FROM run_files
)
SELECT w.shop_id, w.period, w.lens, w.baseline_period, w.line_no, w.line_item, c.amount AS after, b.amount AS before,
    coalesce(c.amount, 0) - coalesce(b.amount, 0) AS change
FROM wanted w
LEFT JOIN current_lines c USING (shop_id, period, line_item)
LEFT JOIN lines b
    ON b.shop_id = w.shop_id AND b.file_id = w.file_id AND b.period = w.baseline_period AND b.line_item = w.line_item
