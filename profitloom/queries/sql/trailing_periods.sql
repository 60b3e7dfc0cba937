SELECT r.shop_id, r.period_start, least(count(e.period_start), 6) AS available, available = 6 AS sufficient,
    coalesce(array_to_string(list_sort(list(strftime(e.period_start, '%Y-%m') ORDER BY e.period_start DESC)[:6]), ','),
        '')
        AS periods
FROM run_history r
LEFT JOIN run_history e ON e.shop_id = r.shop_id AND e.period_start < r.period_start
GROUP BY r.shop_id, r.period_start
