-- Counted day by day.
WITH event_days AS (
    SELECT *, date_trunc('month', day)::DATE AS period
    FROM (
        SELECT event_id, theme,
            unnest(generate_series(start_date, coalesce(end_date, start_date), INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT *, unnest(themes) AS theme FROM season_calendar)
        WHERE theme IS NOT NULL
    )
), stretches AS (
    SELECT *, day(day) - dense_rank() OVER (PARTITION BY theme, period ORDER BY day) AS stretch FROM event_days
), covered AS (
    SELECT theme, period, count(DISTINCT day) AS days, max(stretch_days) AS longest, count(DISTINCT event_id) AS events
    FROM (SELECT *, count(DISTINCT day) OVER (PARTITION BY theme, period, stretch) AS stretch_days FROM stretches)
    GROUP BY ALL
), sales AS (
    SELECT theme, period_start AS period, sum(units) AS u, sum(gross) AS g, sum(profit) AS p
    FROM sku_period_metrics
    WHERE theme IS NOT NULL
    GROUP BY ALL
)
SELECT theme, period, coalesce(days, 0) AS covered_days, covered_days / day(last_day(period)) AS covered_share,
    coalesce(longest, 0) AS longest_stretch, coalesce(events, 0) AS event_count, coalesce(u, 0)::BIGINT AS units,
    coalesce(g, 0)::DOUBLE AS gross, coalesce(p, 0)::DOUBLE AS profit
FROM covered
FULL JOIN sales USING (theme, period)
