-- SKU sheet rows with their period.
SELECT * EXCLUDE (found), range_period(found) AS period
FROM (SELECT *, month_ranges(date_range)[1] AS found FROM sku_rows)
