WITH sold AS (
    SELECT product_id, sum(sales_value)::DECIMAL(22, 2) AS revenue FROM lines GROUP BY ALL HAVING revenue > 0
)
SELECT product_id, row_number() OVER best_first AS position, revenue,
       (sum(revenue) OVER best_first)::DECIMAL(22, 2) AS cumulative_revenue,
       cumulative_revenue / sum(revenue) OVER () AS cumulative_share,
       CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM sold
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
