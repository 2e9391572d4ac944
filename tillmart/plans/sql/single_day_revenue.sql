SELECT DATE '2012-10-15' AS date_key, sum(sales_value)::DECIMAL(22, 2) AS revenue
FROM lines
WHERE lines.date_key = DATE '2012-10-15'
