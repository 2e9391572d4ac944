SELECT grouping(sale_month) = 0 AS by_month, grouping(department) = 0 AS by_department,
       grouping(income_band) = 0 AS by_band, sale_month, department, income_band,
       sum(sales_value)::DECIMAL(22, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households
FROM (SELECT *, strftime(date_key, '%Y-%m') AS sale_month FROM lines)
JOIN products USING (product_id)
JOIN households USING (household_key)
GROUP BY CUBE (sale_month, department, income_band)
HAVING count(*) > 0
