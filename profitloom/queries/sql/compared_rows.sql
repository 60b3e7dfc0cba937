-- The SKU sheet rows on both sides of every pair of workbooks.
SELECT p.*, r.file_id = new_file_id AS is_new, row_idx, struct_pack(
    date_range, sku, listing_ref, product_ref, stock_ref, product_name, category, theme, package_type, profit, gross,
    units, sold_orders, other_income, refund, returned_units, returned_orders, discount, platform_shipping,
    referral_fee, affiliate_commission, refund_admin_fee, affiliate_ads_commission, promotion_fee, campaign_fee,
    ad_cost, order_postage, packing_supplies, return_shipping, other_expense, cogs, ocean_freight, customs,
    unit_price, unit_fixed_cost, unit_cogs, unit_freight, unit_customs, unit_postage, unit_max_profit,
    unit_net_profit, unit_profit_pct, return_rate
) AS cells
FROM compared_files p
JOIN dated_rows r ON r.shop_id = p.shop_id AND r.file_id IN (old_file_id, new_file_id)
WHERE pairing = 'reexport' OR r.period = p.period
