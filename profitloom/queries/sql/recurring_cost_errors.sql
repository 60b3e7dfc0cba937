WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id, sku, component ORDER BY period) AS n FROM cost_errors
)
SELECT shop_id, sku, component, min(period) AS first_period, max(period) AS last_period, count(*) AS months,
    sum(abs(cost) - gross)::DOUBLE AS excess_cost, bool_or(is_latest) AS still_open
FROM numbered
JOIN lens_pairing USING (shop_id, period)
GROUP BY shop_id, sku, component, months_after(period, -n)
HAVING count(*) >= 2
