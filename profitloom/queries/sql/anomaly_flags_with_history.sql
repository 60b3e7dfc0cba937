-- Every flag of the close and those against the trailing history, without their wording.
SELECT * FROM anomaly_flags
UNION
SELECT shop_id, period, if(measure = 'margin', 'I1', 'I2'), sku, '', measure, 'medium',
    if(measure = 'margin', 'down', 'up')
FROM flag_against_trailing
UNION
SELECT shop_id, period, 'H', sku, '', 'caution', 'low', NULL
FROM current_facts
SEMI JOIN flag_against_trailing USING (shop_id, period, sku)
WHERE units < 10
