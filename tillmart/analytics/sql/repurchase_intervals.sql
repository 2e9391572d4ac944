WITH purchase_days AS (
    SELECT department, commodity_desc, household_key,
           date_key - lag(date_key) OVER (PARTITION BY department, commodity_desc, household_key ORDER BY date_key) AS gap
    FROM lines JOIN products USING (product_id)
    WHERE quantity > 0
    GROUP BY department, commodity_desc, household_key, date_key
)
SELECT department, commodity_desc, count(DISTINCT household_key) AS buyers,
       count(DISTINCT household_key) FILTER (gap IS NOT NULL) AS repeat_buyers, count(gap) AS gaps,
       avg(gap) AS mean_gap_days, median(gap::DOUBLE) AS median_gap_days
FROM purchase_days
GROUP BY ALL
