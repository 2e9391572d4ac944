SELECT basket_id, min(household_key) AS household_key, min(store_id) AS store_id, min(date_key) AS date_key,
       count(*) AS lines, count(DISTINCT product_id) AS products, sum(quantity)::BIGINT AS units,
       sum(sales_value)::DECIMAL(22, 2) AS revenue, -sum(retail_disc)::DECIMAL(22, 2) AS shelf_discount,
       -sum(coupon_disc)::DECIMAL(22, 2) AS coupon_discount
FROM lines
GROUP BY basket_id
