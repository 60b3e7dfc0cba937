-- Per run and lens, every SKU that is active now (2) or in the baseline (1).
WITH after AS (
    SELECT r.shop_id, r.period, r.lens, f.sku, f.units AS u2, f.gross AS g2, f.profit AS p2, f.theme AS theme2
    FROM run_files r
    JOIN current_facts f USING (shop_id, period)
    WHERE f.active
), before AS (
    SELECT r.shop_id, r.period, r.lens, f.sku, f.units AS u1, f.gross AS g1, f.profit AS p1, f.theme AS theme1
    FROM run_files r
    JOIN facts f ON f.shop_id = r.shop_id AND f.file_id = r.file_id AND f.period = r.baseline_period
    WHERE f.active
)
SELECT * FROM after FULL JOIN before USING (shop_id, period, lens, sku)
