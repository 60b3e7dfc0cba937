-- The additive columns with their headers; the first 17 are the bridge lines.
SELECT * FROM (VALUES
    (1, 'gross', 'Total Gross Sale'),
    (2, 'refund', 'Total Refund'),
    (3, 'platform_shipping', 'Total Platform Shipping cost'),
    (4, 'referral_fee', 'Total Referral Fee'),
    (5, 'affiliate_commission', 'Total Affiliate commission'),
    (6, 'refund_admin_fee', 'Refund administration fee'),
    (7, 'affiliate_ads_commission', 'Affiliate Shop Ads commission'),
    (8, 'promotion_fee', 'Co-funded promotion service fee'),
    (9, 'campaign_fee', 'Campaign service fee'),
    (10, 'ad_cost', 'Total AD Cost'),
    (11, 'order_postage', 'Total Order Postage Cost'),
    (12, 'packing_supplies', 'Total Packing Supply Cost'),
    (13, 'return_shipping', 'Total Returned Shipping Cost'),
    (14, 'other_expense', 'Total Other Expense'),
    (15, 'cogs', 'Total Cost of Goods Sold'),
    (16, 'ocean_freight', 'Total Ocean Freight Cost'),
    (17, 'customs', 'Total Customs'),
    (18, 'profit', 'Total Profit'),
    (19, 'units', 'Total Sold Units'),
    (20, 'sold_orders', 'Total Sold Orders'),
    (21, 'other_income', 'Total Other Income'),
    (22, 'discount', 'Total Discount'),
    (23, 'returned_units', 'Total Returned Units'),
    (24, 'returned_orders', 'Total Returned Orders')
) AS listed (line_no, column_name, line_item)
