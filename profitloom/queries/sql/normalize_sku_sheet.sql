SELECT shop_id, file_id, period, sku, listing_ref, product_ref, stock_ref, product_name, category, theme, package_type,
    COLUMNS(* EXCLUDE (
        shop_id, file_id, period, sku, listing_ref, product_ref, stock_ref, product_name, category, theme, package_type,
        source_rows, active
    ))::DOUBLE,
    source_rows, active
FROM facts
