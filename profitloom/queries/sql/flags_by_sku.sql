SELECT shop_id, period, sku, count(*) AS flag_count, count(*) FILTER (severity = 'high') AS high_count,
    CASE WHEN high_count > 0 THEN 'high' WHEN bool_or(severity = 'medium') THEN 'medium'
        ELSE 'low' END AS worst_severity,
    string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules,
    string_agg(DISTINCT category, ',' ORDER BY category) AS categories
FROM anomaly_flags
GROUP BY shop_id, period, sku
