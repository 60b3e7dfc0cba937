WITH winners AS (
    SELECT s.*, r.period, r.lens
    FROM run_files r
    JOIN sheet_sums s USING (shop_id, file_id)
    QUALIFY lens = min(lens) OVER (PARTITION BY shop_id, period, sheet, about_period)
)
SELECT w.shop_id, w.period, replace(lower(sheet), ' ', '_') AS code, w.about_period, lens AS source_lens,
    w.amount::DOUBLE AS amount, row_count, divided(w.amount, g.amount) AS share_of_gross,
    if(10 * w.amount >= g.amount, 'caution', 'info') AS severity
FROM (SELECT *, if(sheet = 'Orders Without Payout' AND NOT empty_sheet, 'Total Gross Sale', NULL) AS line_item
    FROM winners) w
LEFT JOIN (SELECT * FROM merged_lines WHERE amount > 0) g USING (shop_id, period, about_period, line_item)
