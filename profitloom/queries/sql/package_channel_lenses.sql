WITH sides AS (
    SELECT shop_id, period, lens,
        max(after) FILTER (line_item = 'Total Gross Sale') AS g2,
        max(before) FILTER (line_item = 'Total Gross Sale') AS g1,
        max(after) FILTER (line_item = 'Total Profit') AS p2, max(before) FILTER (line_item = 'Total Profit') AS p1,
        max(after) FILTER (line_item = 'Total Sold Units') AS u2,
        max(before) FILTER (line_item = 'Total Sold Units') AS u1
    FROM line_changes
    GROUP BY ALL
)
SELECT shop_id, period, lens,
    rounded_ratio(100 * g2 - 100 * g1, g1, 100) AS gross_pct,
    rounded_ratio(100 * p2 - 100 * p1, p1, 100) AS profit_pct,
    rounded_ratio(100 * u2 - 100 * u1, u1, 100) AS units_pct,
    round(rounded_ratio(100 * p2, g2, 100) - rounded_ratio(100 * p1, g1, 100), 2) AS margin_pts,
    cents(g1)::DOUBLE AS baseline_gross, cents(p1)::DOUBLE AS baseline_profit, whole(u1) AS baseline_units,
    rounded_ratio(100 * p1, g1, 100) AS baseline_margin_pct
FROM sides
WHERE g1 + p1 + g2 + p2 IS NOT NULL
