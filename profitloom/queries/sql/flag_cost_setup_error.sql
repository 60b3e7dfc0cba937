SELECT shop_id, period, sku, component, e.cost::DOUBLE AS cost, e.gross::DOUBLE AS gross,
    abs(divided(e.cost, e.gross)) AS ratio_to_gross
FROM cost_errors e
