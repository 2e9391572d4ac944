SELECT store_id, count(*) AS lines, count(*) FILTER (delay > 1) AS late_lines,
       coalesce(sum(sales_value) FILTER (delay > 1), 0)::DECIMAL(22, 2) AS late_revenue,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_until_settled, max(delay) AS longest_delay_days
FROM (SELECT *, (received_on - date_key)::INT AS delay FROM lines)
GROUP BY store_id
