WITH marked AS (
    SELECT shop_id, file_id, row_idx, sku, period, sku IS NOT NULL AND period IS NOT NULL AS kept, [
        gross, refund, platform_shipping, referral_fee, affiliate_commission, refund_admin_fee,
        affiliate_ads_commission,
        promotion_fee, campaign_fee, ad_cost, order_postage, packing_supplies, return_shipping, other_expense, cogs,
        ocean_freight, customs, profit, units, sold_orders, other_income, discount, returned_units, returned_orders
    ] AS cells
    FROM dated_rows
), counted AS (
    SELECT *, len([c FOR c IN cells IF c IS NULL OR trimmed(c) = '']) AS blank,
        len([c FOR c IN cells IF as_number(c) IS NULL]) - blank AS junk,
        row_number() OVER (PARTITION BY shop_id, file_id, period, sku) AS copy_no
    FROM marked
)
SELECT shop_id, file_id, count(*) AS raw_rows,
    count(*) FILTER (sku IS NULL) AS keyless_rows,
    count(*) FILTER (sku IS NOT NULL AND NOT kept) AS bad_range_rows,
    min(row_idx) FILTER (sku IS NOT NULL AND NOT kept) AS first_bad_row,
    sum(if(kept, blank, 0))::BIGINT AS blank_cells,
    sum(if(kept, junk, 0))::BIGINT AS junk_cells,
    count(*) FILTER (kept AND copy_no = 1) AS fact_count,
    count(*) FILTER (kept AND copy_no = 2) AS duplicate_groups,
    count(*) FILTER (kept AND copy_no > 1) AS merged_rows
FROM counted
GROUP BY ALL
