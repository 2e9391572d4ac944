WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_products
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_ab, count(*) / b.baskets AS confidence_ba,
       count(*) * (SELECT count(DISTINCT basket_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.basket_id = b.basket_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5
