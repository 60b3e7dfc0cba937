WITH sorted AS (
    SELECT shop_id, file_id, period, count(*) FILTER (active) AS active_skus,
        list_sort(list(gross::DECIMAL(24, 6)) FILTER (active)) AS g,
        list_sort(list(divided(100 * profit, gross)) FILTER (active AND gross <> 0)) AS m
    FROM facts
    GROUP BY ALL
), cut AS (
    SELECT *,
        [g[q // 4 + 1] + (g[(q + 3) // 4 + 1] - g[q // 4 + 1]) * (q % 4 * 0.25)::DECIMAL(3, 2)
            FOR q IN [k * (len(g) - 1) FOR k IN [1, 2, 3]]]::DOUBLE[] AS gross,
        [m[q // 4 + 1] + (m[(q + 3) // 4 + 1] - m[q // 4 + 1]) * (q % 4 / 4)
            FOR q IN [k * (len(m) - 1) FOR k IN [1, 2, 3]]] AS margin
    FROM sorted
)
SELECT shop_id, file_id, period, active_skus, gross[1] AS gross_p25, gross[2] AS gross_p50, gross[3] AS gross_p75,
    margin[1] AS margin_p25, margin[2] AS margin_p50, margin[3] AS margin_p75
FROM cut
