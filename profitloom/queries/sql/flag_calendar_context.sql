WITH flagged AS (
    SELECT DISTINCT shop_id, period, sku, theme FROM package_flags WHERE rule NOT IN ('D1', 'E1')
)
SELECT shop_id, period, sku, theme, count(event_id) AS event_count,
    first(event_name ORDER BY start_date, event_id) AS first_event, event_count = 0 AS unexplained
FROM flagged
LEFT JOIN season_calendar
    ON list_contains(themes, theme) AND start_date <= last_day(period) AND coalesce(end_date, start_date) >= period
GROUP BY shop_id, period, sku, theme
