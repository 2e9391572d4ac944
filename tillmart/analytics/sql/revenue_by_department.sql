SELECT department, sum(sales_value)::DECIMAL(22, 2) AS revenue, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM lines JOIN products USING (product_id)
GROUP BY department
