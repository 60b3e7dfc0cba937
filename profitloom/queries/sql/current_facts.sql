-- The main file's facts for each run's own month.
SELECT f.*
FROM facts f
JOIN lens_pairing r ON r.shop_id = f.shop_id AND r.main_file_id = f.file_id AND r.period = f.period
