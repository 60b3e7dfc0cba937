WITH surplus AS (
    SELECT * EXCLUDE (row_idx) FROM compared_rows
    EXCEPT ALL
    SELECT * EXCLUDE (row_idx) REPLACE (NOT is_new AS is_new) FROM compared_rows
), topmost AS (
    SELECT old_file_id, new_file_id, is_new, cells, min(row_idx) AS row_idx FROM compared_rows GROUP BY ALL
)
SELECT shop_id, period, pairing, s.old_file_id, s.new_file_id, if(s.is_new, 'added', 'removed') AS change, row_idx,
    copies, unnest(s.cells)
FROM (SELECT *, count(*) AS copies FROM surplus GROUP BY ALL) s
JOIN topmost t ON s.old_file_id = t.old_file_id AND s.new_file_id = t.new_file_id AND s.is_new = t.is_new
    AND s.cells IS NOT DISTINCT FROM t.cells
