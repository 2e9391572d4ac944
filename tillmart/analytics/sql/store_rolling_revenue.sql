WITH days AS (
    SELECT store_id, date_key, sum(sales_value)::DECIMAL(22, 2) AS revenue FROM lines GROUP BY ALL
)
SELECT own.store_id, own.date_key, own.revenue,
       (sum(past.revenue) FILTER (own.date_key - past.date_key < 7))::DECIMAL(22, 2) AS revenue_7d,
       (sum(past.revenue) FILTER (own.date_key - past.date_key < 28))::DECIMAL(22, 2) AS revenue_28d,
       (sum(past.revenue) FILTER (year(own.date_key) = year(past.date_key)))::DECIMAL(22, 2) AS revenue_ytd,
       (sum(past.revenue) FILTER (own.date_key - past.date_key = 364))::DECIMAL(22, 2) AS revenue_year_ago
FROM days own JOIN days past ON own.store_id = past.store_id AND past.date_key <= own.date_key
GROUP BY ALL
