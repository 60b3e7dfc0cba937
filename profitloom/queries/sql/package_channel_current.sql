WITH snapshot AS (
    SELECT shop_id, period,
        max(cents(amount)) FILTER (line_item = 'Total Gross Sale') AS g,
        max(cents(amount)) FILTER (line_item = 'Total Profit') AS p,
        max(abs(cents(amount))) FILTER (line_item = 'Total AD Cost') AS ads,
        max(abs(cents(amount))) FILTER (line_item = 'Total Affiliate commission') AS commission,
        max(abs(cents(amount))) FILTER (line_item = 'Total Platform Shipping cost') AS postage,
        max(abs(cents(amount))) FILTER (line_item = 'Total Cost of Goods Sold') AS goods,
        max(abs(cents(amount))) FILTER (line_item = 'Total Refund') AS refunded,
        max(whole(amount)) FILTER (line_item = 'Total Sold Units') AS units,
        max(whole(amount)) FILTER (line_item = 'Total Sold Orders') AS sold_orders
    FROM current_lines
    GROUP BY ALL
)
SELECT shop_id, period, g::DOUBLE AS gross, p::DOUBLE AS profit, ads::DOUBLE AS ad_cost,
    commission::DOUBLE AS affiliate,
    postage::DOUBLE AS shipping, goods::DOUBLE AS cogs, refunded::DOUBLE AS refund, units, sold_orders,
    rounded_ratio(100 * p, g, 100) AS profit_margin_pct,
    rounded_ratio(100 * ads, g, 100) AS ad_pct_of_gross,
    rounded_ratio(100 * commission, g, 100) AS affiliate_pct_of_gross,
    rounded_ratio(100 * refunded, g, 100) AS refund_rate_pct
FROM snapshot
WHERE g IS NOT NULL AND p IS NOT NULL
