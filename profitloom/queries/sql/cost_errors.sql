-- Logistics costs that exceed gross, as exact decimals.
SELECT shop_id, period, sku, component, cost, gross
FROM (
    UNPIVOT (SELECT * FROM current_facts)
    ON ocean_freight, customs, platform_shipping, order_postage, packing_supplies, return_shipping
    INTO NAME component VALUE cost
)
WHERE gross > 0 AND abs(cost) > gross
