WITH recent AS (
    SELECT shop_id, period_start FROM run_history
    WHERE period_start < DATE '2025-09-01'
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY period_start DESC) <= 3
), windowed AS (
    SELECT *, sum(amount) OVER same_line AS total, count(amount) OVER same_line AS amounts
    FROM channel_period_metrics
    JOIN (SELECT *, rank() OVER (PARTITION BY shop_id ORDER BY period_start) AS month_no FROM recent)
        USING (shop_id, period_start)
    WINDOW same_line AS (PARTITION BY shop_id, line_item)
)
SELECT shop_id, period_start, line_item, month_no, period_end, amount, divided(total, amounts) AS trailing_mean
FROM windowed
