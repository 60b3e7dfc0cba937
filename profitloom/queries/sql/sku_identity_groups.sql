WITH RECURSIVE offers AS (
    SELECT DISTINCT shop_id, sku, if(trimmed(listing_ref) <> '', listing_ref, NULL) AS listing
    FROM sku_rows
    WHERE sku IS NOT NULL
), reached AS (
    SELECT shop_id, sku, sku AS other FROM offers
    UNION
    SELECT r.shop_id, r.sku, b.sku
    FROM reached r
    JOIN offers a ON a.shop_id = r.shop_id AND a.sku = r.other
    JOIN offers b ON b.shop_id = a.shop_id AND b.listing = a.listing
)
SELECT r.shop_id, r.sku, min(other) AS group_sku, count(DISTINCT other) AS group_skus,
    count(DISTINCT listing) AS group_listings
FROM reached r
JOIN offers o ON o.shop_id = r.shop_id AND o.sku = r.other
GROUP BY ALL
