WITH missing AS (
    (SELECT product_id FROM lines UNION SELECT product_id FROM coupon_links) EXCEPT SELECT product_id FROM product
)
SELECT product_id, count(date_key) AS lines, coalesce(sum(sales_value), 0)::DECIMAL(22, 2) AS revenue,
       min(date_key) AS first_sold, max(date_key) AS last_sold,
       (SELECT count(*) FROM coupon_links link WHERE link.product_id = missing.product_id) AS coupon_links,
       count(date_key) > 0 AS blocks_build
FROM missing LEFT JOIN lines USING (product_id)
GROUP BY product_id
