-- The quality sheet totals, as exact decimals.
WITH listed AS (
    SELECT DISTINCT shop_id, file_id, period, baseline_period, unnest(sheet_names) AS sheet
    FROM workbook_validation
    JOIN landed_files USING (shop_id, file_id)
    WHERE status = 'valid'
), numbered AS (
    SELECT shop_id, file_id, sheet, trunc(as_number(period_no)) AS month_no, coalesce(as_number(amount), 0) AS figure
    FROM quality_rows
    WHERE month_no IS NOT NULL
), sums AS (
    SELECT shop_id, file_id, sheet, if(month_no = 1, baseline_period, period) AS about_period, count(*) AS row_count,
        sum(figure) AS amount, false AS empty_sheet
    FROM listed
    JOIN numbered USING (shop_id, file_id, sheet)
    WHERE month_no IN (1, 2)
    GROUP BY ALL
    UNION ALL
    SELECT shop_id, file_id, sheet, period, 0, 0, true FROM listed ANTI JOIN numbered USING (shop_id, file_id, sheet)
)
SELECT * REPLACE (if(sheet = 'Unmapped Payout', NULL, amount) AS amount)
FROM sums
WHERE sheet IN ('Unmapped Ads', 'Canceled Shipping', 'Unmapped Payout', 'Orders Without Payout')
