WITH purchases AS (
    FROM lines WHERE quantity > 0
),
compared AS (
    SELECT product_id, last_day(date_key + to_years(years_back)) AS month_end,
           sum(sales_value) FILTER (years_back = 0) AS sold, sum(sales_value) FILTER (years_back = 1) AS sold_before,
           sum(quantity) FILTER (years_back = 0) AS units, sum(quantity) FILTER (years_back = 1) AS units_before,
           ((100 * sold_before)::HUGEINT * (units - units_before) // units_before)::BIGINT * 0.01 AS volume
    FROM (SELECT *, unnest([0, 1]) AS years_back FROM purchases)
    GROUP BY 1, 2
),
steps AS (
    SELECT date_key, lead(date_key) OVER (ORDER BY date_key) - date_key AS step FROM (SELECT DISTINCT date_key FROM purchases)
),
complete AS (
    SELECT last_day(date_key + days_later::INTEGER) AS month_end
    FROM (SELECT date_key, unnest(range(CASE WHEN step <= 5 THEN step ELSE 1 END)) AS days_later FROM steps)
    GROUP BY month_end HAVING count(*) = day(month_end)
)
SELECT department, strftime(month_end, '%Y-%m') AS sale_month, coalesce(sum(sold), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(sold_before), 0)::DECIMAL(22, 2) AS revenue_year_ago,
       coalesce(sum(volume), 0)::DECIMAL(22, 2) AS volume_effect,
       coalesce(sum(sold - sold_before - volume), 0)::DECIMAL(22, 2) AS price_effect,
       coalesce(sum(coalesce(sold, -sold_before)) FILTER (volume IS NULL), 0)::DECIMAL(22, 2) AS range_effect
FROM compared JOIN products USING (product_id)
WHERE month_end IN (FROM complete) AND last_day(month_end - INTERVAL 1 YEAR) IN (FROM complete)
GROUP BY department, month_end
