WITH RECURSIVE links AS (
    SELECT a.product_id AS sender, b.product_id AS receiver, count(*) / sum(count(*)) OVER (PARTITION BY sender) AS share
    FROM basket_products a JOIN basket_products b ON a.basket_id = b.basket_id AND a.product_id <> b.product_id
    GROUP BY sender, receiver
    HAVING count(*) >= 5
),
scores (iteration, product_id, neighbours, products, score) AS (
    SELECT 0, sender, count(*), count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY sender
    UNION ALL
    SELECT iteration + 1, receiver, count(*), products, 0.15 / products + 0.85 * sum(score * share)
    FROM scores JOIN links ON sender = product_id
    WHERE iteration < 20
    GROUP BY iteration, receiver, products
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 20
