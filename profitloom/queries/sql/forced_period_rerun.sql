SELECT shop_id,
    CASE
        WHEN is_idle THEN 'nothing_to_do'
        WHEN latest IS NULL THEN 'no_valid_files'
        WHEN verdict IS NULL THEN 'no_such_period'
        WHEN verdict <> 'ready' THEN verdict
        ELSE 'complete'
    END AS outcome,
    coalesce(m.status = 'complete', false) AS was_complete,
    if(outcome = 'complete', 'complete', m.status) AS status,
    if(outcome = 'complete', n.mom_file, m.mom_file) AS mom_file,
    if(outcome = 'complete', n.yoy_file, m.yoy_file) AS yoy_file
FROM (SELECT *, DATE '2025-09-01' AS period FROM shops)
LEFT JOIN run_manifest m USING (shop_id, period)
LEFT JOIN run_preflight USING (shop_id, period)
LEFT JOIN run_file_names n USING (shop_id, period)
