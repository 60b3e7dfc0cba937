WITH sums AS (
    SELECT shop_id, file_id, period, column_name, sum(figure) AS total
    FROM (
        UNPIVOT (SELECT * FROM facts)
        ON COLUMNS(* EXCLUDE (
            shop_id, file_id, period, sku, listing_ref, product_ref, stock_ref, product_name, category, theme,
            package_type, source_rows, active
        ))
        INTO NAME column_name VALUE figure
    )
    GROUP BY ALL
)
SELECT shop_id, file_id, period, line_item, amount::DOUBLE AS summary_amount, coalesce(total, 0)::DOUBLE AS sku_total,
    (amount - coalesce(total, 0))::DOUBLE AS gap
FROM lines
JOIN additive_columns USING (line_item)
LEFT JOIN sums USING (shop_id, file_id, period, column_name)
WHERE abs(amount - coalesce(total, 0)) > 0.01
