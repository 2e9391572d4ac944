-- Coupons and products are the nodes of one graph, and each takes the smallest coupon among its neighbours' labels.
WITH RECURSIVE edges (here, there) AS (
    SELECT 'coupon ' || coupon_upc, 'product ' || product_id FROM catalogued_links
    UNION SELECT 'product ' || product_id, 'coupon ' || coupon_upc FROM catalogued_links
),
labels (node, family_id) USING KEY (node) AS (
    SELECT DISTINCT 'coupon ' || coupon_upc, coupon_upc FROM catalogued_links
    UNION ALL
    SELECT there, min(changed.family_id)
    FROM labels changed JOIN edges ON here = changed.node LEFT JOIN recurring.labels known ON known.node = there
    WHERE known.family_id IS NULL OR changed.family_id < known.family_id
    GROUP BY there
)
SELECT DISTINCT coupon_upc, family_id, count(DISTINCT coupon_upc) OVER (PARTITION BY family_id) AS family_coupons,
       count(DISTINCT product_id) OVER (PARTITION BY family_id) AS family_products
FROM catalogued_links JOIN labels ON node = 'coupon ' || coupon_upc
