WITH paid AS (
    SELECT department, commodity_desc, quantity, retail_disc,
           ln(sales_value / (sales_value - retail_disc)) AS x, ln(quantity) AS y
    FROM lines JOIN products USING (product_id)
    WHERE quantity > 0 AND sales_value > 0
)
SELECT department, commodity_desc, count(*) AS lines, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
       CASE WHEN count(DISTINCT quantity) > 1 THEN corr(y, x) ** 2 END AS r_squared
FROM paid
GROUP BY ALL
HAVING count(*) >= 30 AND min(retail_disc) < 0 AND max(retail_disc) = 0
