-- Both profit deltas and the gate, for the SKUs of runs with both lenses.
SELECT shop_id, period, sku, m.profit_delta AS mom, y.profit_delta AS yoy, gate
FROM lens_deltas m
JOIN lens_deltas y USING (shop_id, period, sku)
JOIN gates USING (shop_id, period)
WHERE m.lens = 'mom' AND y.lens = 'yoy'
