WITH moves AS (
    SELECT shop_id, period, 'D1' AS rule, 'channel' AS sku, lens, profit_move,
        coalesce(sum(gross_delta), 0) AS gross_move
    FROM profit_changes
    LEFT JOIN lens_deltas USING (shop_id, period, lens)
    GROUP BY shop_id, period, lens, profit_move
    UNION ALL
    SELECT shop_id, period, 'D2', sku, lens, profit_delta, gross_delta FROM lens_deltas
)
SELECT shop_id, period, rule, sku, lens, profit_move::DOUBLE AS profit_change, gross_move::DOUBLE AS gross_change,
    g.gate::DOUBLE AS gate
FROM moves
JOIN gates g USING (shop_id, period)
WHERE profit_move <= -g.gate AND gross_move >= -g.gate
