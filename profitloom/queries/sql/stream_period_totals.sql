SELECT shop_id, file_id, period, sum(source_rows)::BIGINT AS row_count, sum(f.units)::DOUBLE AS units,
    sum(f.gross)::DOUBLE AS gross, sum(f.profit)::DOUBLE AS profit, (max(amount) - sum(f.gross))::DOUBLE AS gross_gap
FROM facts f
LEFT JOIN (SELECT * FROM lines WHERE line_item = 'Total Gross Sale') USING (shop_id, file_id, period)
GROUP BY ALL
