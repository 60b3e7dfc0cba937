WITH RECURSIVE closes AS (
    SELECT shop_id, period, lag(period) OVER (PARTITION BY shop_id ORDER BY period) AS previous_period
    FROM lens_pairing
), raised AS (
    SELECT shop_id, period, sku, rule, kind FROM package_flags WHERE rule != 'H'
    UNION ALL
    SELECT shop_id, period, sku, 'I', 'below_historical_avg' FROM flag_against_trailing
), noticed AS (
    SELECT shop_id, period, if(rule IN ('D1', 'E1'), 'channel', 'sku') AS scope, sku, rule[1] AS pipeline_rule_id, kind,
        count(*) AS flags
    FROM raised
    GROUP BY ALL
), chains AS (
    SELECT shop_id, period, scope, sku, pipeline_rule_id, 1::BIGINT AS runs, period AS since FROM noticed
    UNION ALL
    SELECT n.shop_id, n.period, n.scope, n.sku, n.pipeline_rule_id, c.runs + 1, c.since
    FROM chains c
    JOIN closes r ON r.shop_id = c.shop_id AND r.previous_period = c.period
    JOIN noticed n ON n.shop_id = r.shop_id AND n.period = r.period AND n.scope = c.scope AND n.sku = c.sku
        AND n.pipeline_rule_id = c.pipeline_rule_id
), streaks AS (
    SELECT shop_id, period AS last_flagged, scope, sku, pipeline_rule_id, max(runs) AS runs_flagged,
        min(since) AS first_period
    FROM chains
    GROUP BY ALL
), carried AS (
    SELECT n.shop_id, r.period, scope, sku, pipeline_rule_id, kind, true AS flagged_before
    FROM noticed n
    JOIN closes r ON r.shop_id = n.shop_id AND r.previous_period = n.period
), followed AS (
    SELECT *, if(flags IS NULL, previous_period, period) AS last_flagged
    FROM noticed
    FULL JOIN carried USING (shop_id, period, scope, sku, pipeline_rule_id, kind)
    JOIN closes USING (shop_id, period)
)
SELECT shop_id, period, scope, sku, pipeline_rule_id, kind, previous_period,
    CASE WHEN flags IS NULL THEN 'ended' WHEN flagged_before THEN 'persisting' ELSE 'new' END AS status,
    coalesce(flags, 0) AS flag_count, runs_flagged, first_period
FROM followed
JOIN streaks USING (shop_id, last_flagged, scope, sku, pipeline_rule_id)
