WITH shared AS (
    SELECT old_file_id, new_file_id, cells FROM compared_rows WHERE is_new
    INTERSECT ALL
    SELECT old_file_id, new_file_id, cells FROM compared_rows WHERE NOT is_new
), sizes AS (
    SELECT old_file_id, new_file_id, count(*) FILTER (is_new) AS new_rows, count(*) FILTER (NOT is_new) AS old_rows
    FROM compared_rows
    GROUP BY ALL
)
SELECT shop_id, period, pairing, old_file_id, new_file_id, coalesce(in_both, 0) AS shared_rows,
    coalesce(new_rows, 0) - shared_rows AS added_rows, coalesce(old_rows, 0) - shared_rows AS removed_rows
FROM compared_files
LEFT JOIN sizes USING (old_file_id, new_file_id)
LEFT JOIN (SELECT old_file_id, new_file_id, count(*) AS in_both FROM shared GROUP BY ALL)
    USING (old_file_id, new_file_id)
