WITH listing AS (
    SELECT * FROM run_files WHERE list_contains(sheet_names, 'Orders Without Payout')
), unsettled AS (
    SELECT shop_id, file_id, order_ref, trunc(as_number(period_no)) AS month_no,
        coalesce(as_number(amount), 0) AS figure
    FROM quality_rows
    WHERE sheet = 'Orders Without Payout' AND order_ref IS NOT NULL
)
SELECT c.shop_id, c.period, count(DISTINCT o.order_ref) AS open_orders, coalesce(sum(figure), 0)::DOUBLE AS open_amount,
    count(DISTINCT s.order_ref) AS still_open_orders,
    coalesce(sum(figure) FILTER (s.order_ref IS NOT NULL), 0)::DOUBLE AS still_open_amount
FROM listing c
JOIN listing n ON n.shop_id = c.shop_id AND n.period = months_after(c.period, 1) AND n.lens = 'mom'
LEFT JOIN unsettled o ON o.shop_id = c.shop_id AND o.file_id = c.file_id AND o.month_no = 2
LEFT JOIN (SELECT DISTINCT shop_id, file_id, order_ref FROM unsettled WHERE month_no = 1) s
    ON s.shop_id = c.shop_id AND s.file_id = n.file_id AND s.order_ref = o.order_ref
WHERE c.file_id = c.main_file_id
GROUP BY ALL
