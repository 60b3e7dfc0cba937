SELECT shop_id, period, category, count(rule) AS flag_count, count(*) FILTER (severity = 'high') AS high_count,
    count(*) FILTER (severity = 'medium') AS medium_count, count(*) FILTER (severity = 'low') AS low_count,
    count(DISTINCT sku) FILTER (rule NOT IN ('D1', 'E1')) AS flagged_skus
FROM (SELECT shop_id, period, unnest(['trend', 'ad', 'margin', 'data_integrity', 'caution']) AS category
    FROM lens_pairing)
LEFT JOIN anomaly_flags USING (shop_id, period, category)
GROUP BY ALL
