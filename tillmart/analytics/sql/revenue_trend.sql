SELECT year(date_key)::INT AS year, month(date_key)::INT AS month, sum(sales_value)::DECIMAL(22, 2) AS revenue,
       count(DISTINCT basket_id) AS baskets, count(DISTINCT date_key)::INT AS trading_days,
       revenue / baskets AS average_basket
FROM lines
WHERE last_day(date_key) <= (SELECT max(date_key) FROM lines)
GROUP BY 1, 2
