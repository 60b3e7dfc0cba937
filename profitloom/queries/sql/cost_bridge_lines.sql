SELECT shop_id, period, lens, line_no::BIGINT AS line_no, line_item, cents(change)::DOUBLE AS delta,
    CASE WHEN lens = 'mom' THEN rounded_ratio(100 * change, profit_move, 100) END AS pct_of_profit_delta
FROM line_changes
JOIN profit_changes USING (shop_id, period, lens)
WHERE line_no <= 17
