SELECT shop_id, file_id, period, sku,
    divided(gross, units) AS price_per_unit,
    divided(-cogs, units) AS cogs_per_unit,
    divided(-ocean_freight, units) AS freight_per_unit,
    divided(-customs, units) AS customs_per_unit,
    divided(profit, units) AS profit_per_unit,
    divided(returned_units, units) AS return_rate
FROM facts
WHERE active
