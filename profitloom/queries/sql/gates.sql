-- Each run's gate, as an exact decimal.
SELECT shop_id, period, coalesce(amount, summed, 0)::DECIMAL(24, 6) AS period_profit,
    if(amount IS NULL, 'skus', 'summary') AS profit_source, greatest(100, abs(period_profit) * 0.01) AS gate
FROM lens_pairing
LEFT JOIN (SELECT * FROM current_lines WHERE line_item = 'Total Profit') USING (shop_id, period)
LEFT JOIN (SELECT shop_id, period, sum(profit) AS summed FROM current_facts WHERE active GROUP BY ALL)
    USING (shop_id, period)
