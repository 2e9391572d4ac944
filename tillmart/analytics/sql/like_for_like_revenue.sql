WITH compared AS (
    SELECT store_id, last_day(date_key + to_years(years_back)) AS month_end,
           sum(sales_value) FILTER (years_back = 0) AS sold, sum(sales_value) FILTER (years_back = 1) AS sold_before
    FROM (SELECT *, unnest([0, 1]) AS years_back FROM lines)
    GROUP BY ALL
),
steps AS (
    SELECT date_key, lead(date_key) OVER (ORDER BY date_key) - date_key AS step FROM (SELECT DISTINCT date_key FROM lines)
),
complete AS (
    SELECT last_day(date_key + days_later::INTEGER) AS month_end
    FROM (SELECT date_key, unnest(range(CASE WHEN step <= 5 THEN step ELSE 1 END)) AS days_later FROM steps)
    GROUP BY month_end HAVING count(*) = day(month_end)
)
SELECT strftime(month_end, '%Y-%m') AS sale_month, count(sold) AS stores, count(sold + sold_before) AS comparable_stores,
       coalesce(sum(sold), 0)::DECIMAL(22, 2) AS revenue, coalesce(sum(sold_before), 0)::DECIMAL(22, 2) AS revenue_year_ago,
       coalesce(sum(sold) FILTER (sold_before IS NOT NULL), 0)::DECIMAL(22, 2) AS comparable_revenue,
       coalesce(sum(sold_before) FILTER (sold IS NOT NULL), 0)::DECIMAL(22, 2) AS comparable_year_ago,
       revenue / nullif(revenue_year_ago, 0) - 1 AS growth,
       comparable_revenue / nullif(comparable_year_ago, 0) - 1 AS like_for_like_growth
FROM compared
WHERE month_end IN (FROM complete) AND last_day(month_end - INTERVAL 1 YEAR) IN (FROM complete)
GROUP BY month_end
