-- The main file's lines for each run's own month.
SELECT l.*
FROM lines l
JOIN lens_pairing r ON r.shop_id = l.shop_id AND r.main_file_id = l.file_id AND r.period = l.period
