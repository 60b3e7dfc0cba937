SELECT shop_id, period, lens, baseline_period, profit_move::DOUBLE AS profit_change,
    explained::DOUBLE AS sum_of_line_deltas, (profit_move - explained)::DOUBLE AS residual,
    abs(profit_move - explained) <= 1 AS reconciles
FROM profit_changes
