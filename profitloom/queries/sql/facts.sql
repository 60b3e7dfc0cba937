-- The facts of every workbook, as exact decimals.
SELECT *, units > 0 AS active
FROM (
    SELECT shop_id, file_id, period, sku,
        arg_min(listing_ref, row_idx) AS listing_ref,
        arg_min(product_ref, row_idx) AS product_ref,
        arg_min(stock_ref, row_idx) AS stock_ref,
        arg_min(product_name, row_idx) AS product_name,
        arg_min(category, row_idx) AS category,
        arg_min(theme, row_idx) AS theme,
        arg_min(package_type, row_idx) AS package_type,
        coalesce(sum(as_number(profit)), 0) AS profit,
        coalesce(sum(as_number(gross)), 0) AS gross,
        coalesce(sum(as_number(units)), 0) AS units,
        coalesce(sum(as_number(sold_orders)), 0) AS sold_orders,
        coalesce(sum(as_number(other_income)), 0) AS other_income,
        coalesce(sum(as_number(refund)), 0) AS refund,
        coalesce(sum(as_number(returned_units)), 0) AS returned_units,
        coalesce(sum(as_number(returned_orders)), 0) AS returned_orders,
        coalesce(sum(as_number(discount)), 0) AS discount,
        coalesce(sum(as_number(platform_shipping)), 0) AS platform_shipping,
        coalesce(sum(as_number(referral_fee)), 0) AS referral_fee,
        coalesce(sum(as_number(affiliate_commission)), 0) AS affiliate_commission,
        coalesce(sum(as_number(refund_admin_fee)), 0) AS refund_admin_fee,
        coalesce(sum(as_number(affiliate_ads_commission)), 0) AS affiliate_ads_commission,
        coalesce(sum(as_number(promotion_fee)), 0) AS promotion_fee,
        coalesce(sum(as_number(campaign_fee)), 0) AS campaign_fee,
        coalesce(sum(as_number(ad_cost)), 0) AS ad_cost,
        coalesce(sum(as_number(order_postage)), 0) AS order_postage,
        coalesce(sum(as_number(packing_supplies)), 0) AS packing_supplies,
        coalesce(sum(as_number(return_shipping)), 0) AS return_shipping,
        coalesce(sum(as_number(other_expense)), 0) AS other_expense,
        coalesce(sum(as_number(cogs)), 0) AS cogs,
        coalesce(sum(as_number(ocean_freight)), 0) AS ocean_freight,
        coalesce(sum(as_number(customs)), 0) AS customs,
        count(*) AS source_rows
    FROM dated_rows
    WHERE sku IS NOT NULL AND period IS NOT NULL
    GROUP BY shop_id, file_id, period, sku
)
