SELECT store_id, (row_number() OVER (ORDER BY sum(sales_value) DESC, store_id))::INT AS position,
       sum(sales_value)::DECIMAL(22, 2) AS revenue, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM lines
GROUP BY store_id
QUALIFY position <= 10
