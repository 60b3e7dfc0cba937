SELECT date_trunc('week', landed_at)::DATE AS week_start, lens, count(*) AS files,
    sum(delay)::DOUBLE / count(*) / 86400e6 AS mean_delay_days, max(delay) / 86400e6 AS max_delay_days,
    count(*) FILTER (delay > 10 * 86400e6) AS overdue_files
FROM (
    SELECT *, epoch_us(landed_at) - epoch_us(period + INTERVAL 1 MONTH) AS delay
    FROM named_files
    WHERE name_fault IS NULL
)
GROUP BY 1, 2
