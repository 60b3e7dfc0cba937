WITH repeated AS (
    SELECT *, unnest(['portfolio', 'shop', 'category', 'theme', 'category_theme']) AS level FROM current_facts
)
SELECT period, level, if(level = 'portfolio', NULL, shop_id) AS shop_id,
    if(level LIKE 'category%', category, NULL) AS category, if(level LIKE '%theme', theme, NULL) AS theme,
    count(*) AS skus, count(*) FILTER (active) AS active_skus,
    sum(units)::DOUBLE AS units, sum(gross)::DOUBLE AS gross, sum(refund)::DOUBLE AS refund,
    sum(platform_shipping)::DOUBLE AS platform_shipping, sum(referral_fee)::DOUBLE AS referral_fee,
    sum(affiliate_commission)::DOUBLE AS affiliate_commission, sum(refund_admin_fee)::DOUBLE AS refund_admin_fee,
    sum(affiliate_ads_commission)::DOUBLE AS affiliate_ads_commission, sum(promotion_fee)::DOUBLE AS promotion_fee,
    sum(campaign_fee)::DOUBLE AS campaign_fee, sum(ad_cost)::DOUBLE AS ad_cost,
    sum(order_postage)::DOUBLE AS order_postage, sum(packing_supplies)::DOUBLE AS packing_supplies,
    sum(return_shipping)::DOUBLE AS return_shipping, sum(other_expense)::DOUBLE AS other_expense,
    sum(cogs)::DOUBLE AS cogs, sum(ocean_freight)::DOUBLE AS ocean_freight, sum(customs)::DOUBLE AS customs,
    sum(profit)::DOUBLE AS profit,
    100 * sum(profit)::DOUBLE / nullif(sum(gross), 0)::DOUBLE + 0 AS margin_pct
FROM repeated
GROUP BY 1, 2, 3, 4, 5
