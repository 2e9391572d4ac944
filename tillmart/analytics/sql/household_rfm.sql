WITH figures AS (
    SELECT household_key, ((SELECT max(date_key) FROM lines) - max(date_key))::INT AS recency_days,
           count(DISTINCT basket_id) AS baskets, sum(sales_value)::DECIMAL(22, 2) AS revenue
    FROM lines
    GROUP BY household_key
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY baskets) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM figures
