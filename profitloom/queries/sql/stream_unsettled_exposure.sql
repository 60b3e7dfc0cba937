SELECT s.shop_id, s.file_id, about_period, row_count, s.amount::DOUBLE AS amount,
    divided(s.amount, g.amount) AS share_of_gross, if(10 * s.amount >= g.amount, 'caution', 'info') AS severity
FROM sheet_sums s
LEFT JOIN lines g
    ON g.shop_id = s.shop_id AND g.file_id = s.file_id AND g.period = s.about_period
    AND g.line_item = 'Total Gross Sale' AND g.amount > 0
WHERE sheet = 'Orders Without Payout' AND NOT empty_sheet
