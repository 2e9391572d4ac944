SELECT department, year(month_end)::INT AS year, strftime(month_end, '%b') AS month_name,
       sum(sales_value)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, last_day(date_key) AS month_end FROM lines) JOIN products USING (product_id)
GROUP BY department, month_end
ORDER BY revenue DESC, department NULLS LAST, month_end
LIMIT 30
