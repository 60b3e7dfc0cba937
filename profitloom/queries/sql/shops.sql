-- Every shop with a landing folder, and whether there is anything to work on in it.
SELECT shop_id, bool_and(status = 'ignored') AS is_idle, max(period) AS latest FROM workbook_validation GROUP BY ALL
