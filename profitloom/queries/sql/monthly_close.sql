WITH outcomes AS (
    SELECT shop_id, period,
        CASE
            WHEN is_idle THEN 'nothing_to_do'
            WHEN period IS NULL THEN 'no_valid_files'
            WHEN status = 'complete' THEN 'skipped'
            WHEN verdict <> 'ready' THEN verdict
            ELSE 'complete'
        END AS outcome
    FROM (SELECT *, latest AS period FROM shops)
    LEFT JOIN run_manifest USING (shop_id, period)
    LEFT JOIN run_preflight USING (shop_id, period)
), figures AS (
    SELECT shop_id, period, 'complete' AS outcome, gross, profit,
        max(records) FILTER (component = 'sku_metrics_current') AS active_skus,
        max(records) FILTER (component = 'anomaly_flags') AS flags,
        max(records) FILTER (component = 'data_quality_warnings') AS warnings
    FROM write_analysis_packages
    JOIN package_channel_current USING (shop_id, period)
    GROUP BY ALL
)
SELECT shop_id, period, outcome, (outcome NOT IN ('nothing_to_do', 'skipped', 'complete'))::BIGINT AS exit_code,
    gross, profit, active_skus, flags, warnings
FROM outcomes
LEFT JOIN figures USING (shop_id, period, outcome)
