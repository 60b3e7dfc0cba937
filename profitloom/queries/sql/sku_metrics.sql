SELECT shop_id, file_id, period, sku, product_name, theme, category,
    units::DOUBLE AS units, gross::DOUBLE AS gross, profit::DOUBLE AS profit,
    (-ad_cost)::DOUBLE AS ad_spend, (f.profit - ad_cost)::DOUBLE AS profit_before_ads,
    divided(100 * f.profit, f.gross) AS profit_margin_pct,
    divided(f.profit - ad_cost, f.gross) AS contribution_margin,
    CASE WHEN ad_spend > 0 AND contribution_margin > 0 THEN divided(f.gross, f.profit - ad_cost) END AS breakeven_roas
FROM facts f
WHERE active
