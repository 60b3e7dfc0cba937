SELECT shop_id, period, sku, if(mom <= -d.gate, 'A', 'C') AS rule, mom::DOUBLE AS profit_delta_mom,
    yoy::DOUBLE AS profit_delta_yoy, d.gate::DOUBLE AS gate
FROM two_lens_deltas d
WHERE yoy <= -d.gate
