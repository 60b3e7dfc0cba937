SELECT shop_id, period, sku,
    coalesce(m.u2, y.u2)::DOUBLE AS current_units,
    coalesce(m.g2, y.g2)::DOUBLE AS current_gross,
    coalesce(m.p2, y.p2)::DOUBLE AS current_profit,
    m.units_delta::DOUBLE AS units_delta_mom, m.gross_delta::DOUBLE AS gross_delta_mom,
    m.profit_delta::DOUBLE AS profit_delta_mom, m.status AS status_mom,
    y.units_delta::DOUBLE AS units_delta_yoy, y.gross_delta::DOUBLE AS gross_delta_yoy,
    y.profit_delta::DOUBLE AS profit_delta_yoy, y.status AS status_yoy
FROM (SELECT * FROM lens_deltas WHERE lens = 'mom') m
FULL JOIN (SELECT * FROM lens_deltas WHERE lens = 'yoy') y USING (shop_id, period, sku)
