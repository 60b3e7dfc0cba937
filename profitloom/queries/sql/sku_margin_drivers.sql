WITH sold AS (
    SELECT shop_id, file_id, period, sku, gross, profit, refund, platform_shipping, referral_fee, affiliate_commission,
        refund_admin_fee, affiliate_ads_commission, promotion_fee, campaign_fee, ad_cost, order_postage,
        packing_supplies, return_shipping, other_expense, cogs, ocean_freight, customs
    FROM facts
    WHERE active AND gross > 0
), costs AS (
    UNPIVOT sold ON COLUMNS(* EXCLUDE (shop_id, file_id, period, sku, gross, profit)) INTO NAME component VALUE amount
), components AS (
    SELECT * FROM costs
    UNION ALL
    SELECT shop_id, file_id, period, sku, gross, profit, 'residual', profit - gross - sum(amount)
    FROM costs
    GROUP BY shop_id, file_id, period, sku, gross, profit
), millionths AS (
    SELECT * EXCLUDE (gross, profit, amount), (COLUMNS(['gross', 'profit', 'amount']) * 1000000)::HUGEINT
    FROM components
), compared AS (
    SELECT r.shop_id, r.period, r.lens, c.sku, c.component,
        100 * c.amount / c.gross AS current_pct, 100 * b.amount / b.gross AS baseline_pct,
        100 * (c.amount * b.gross - b.amount * c.gross) AS effect,
        100 * (c.profit * b.gross - b.profit * c.gross) AS margin, c.gross * b.gross AS divisor
    FROM run_files r
    JOIN millionths c ON c.shop_id = r.shop_id AND c.file_id = r.main_file_id AND c.period = r.period
    JOIN millionths b ON b.shop_id = r.shop_id AND b.file_id = r.file_id AND b.period = r.baseline_period
        AND b.sku = c.sku AND b.component = c.component
    WHERE c.amount != 0 OR b.amount != 0
)
SELECT * EXCLUDE (effect, margin, divisor), rounded_ratio(effect, divisor, 1000000) AS effect_pts,
    rounded_ratio(margin, divisor, 1000000) AS margin_pts
FROM compared
