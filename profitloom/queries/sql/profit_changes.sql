-- Per run and lens, the exact changes of Summary profit, of ad cost and of all bridge lines together.
SELECT shop_id, period, lens, baseline_period,
    sum(change) FILTER (line_item = 'Total Profit') AS profit_move,
    sum(change) FILTER (line_item = 'Total AD Cost') AS ad_move,
    sum(change) FILTER (line_no <= 17) AS explained
FROM line_changes
GROUP BY ALL
