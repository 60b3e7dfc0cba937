WITH runs AS (
    SELECT shop_id, period_start, count(*) AS run_count,
        bool_or(length(source_file) > 255 OR length(schema_version) > 32) AS long_run
    FROM run_history
    GROUP BY ALL
), skus AS (
    SELECT shop_id, period_start, count(*) AS sku_count, count(DISTINCT sku) AS different_skus,
        bool_or(length(sku) > 128 OR length(theme) > 128) AS long_sku, max(abs(profit_margin_pct)) AS widest_margin,
        sum(units) AS u, sum(gross) AS g, sum(profit) AS p, sum(ad_cost) AS a
    FROM sku_period_metrics
    GROUP BY ALL
), items AS (
    SELECT shop_id, period_start, count(*) AS line_count, count(DISTINCT line_item) AS different_lines,
        bool_or(length(line_item) > 128) AS long_line, sum(amount) AS amounts
    FROM channel_period_metrics
    GROUP BY ALL
)
SELECT shop_id, period_start,
    CASE
        WHEN run_count IS NULL THEN 'unrecorded'
        WHEN run_count > 1 OR sku_count > different_skus OR line_count > different_lines THEN 'repeated_key'
        WHEN long_run OR long_sku OR long_line THEN 'too_long'
        WHEN widest_margin >= 1000 THEN 'out_of_range'
        ELSE 'migrated'
    END AS outcome,
    coalesce(run_count, 0) AS run_count, coalesce(sku_count, 0) AS sku_count, coalesce(line_count, 0) AS line_count,
    coalesce(u, 0)::BIGINT AS units, coalesce(g, 0)::DECIMAL(28, 2) AS gross, coalesce(p, 0)::DECIMAL(28, 2) AS profit,
    coalesce(a, 0)::DECIMAL(28, 2) AS ad_cost, coalesce(amounts, 0)::DECIMAL(28, 2) AS line_total
FROM runs
FULL JOIN skus USING (shop_id, period_start)
FULL JOIN items USING (shop_id, period_start)
