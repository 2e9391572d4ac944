SELECT date_key, store_id, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       sum(sales_value)::DECIMAL(22, 2) AS revenue, max(received_on) AS last_received_on
FROM lines
GROUP BY ALL
