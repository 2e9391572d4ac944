WITH members AS (
    SELECT household_key, date_trunc('month', min(date_key))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_households
    FROM lines
    GROUP BY household_key
)
SELECT cohort_month, date_diff('month', cohort_month, date_key)::INT AS months_since, cohort_households,
       count(DISTINCT household_key) AS active_households, active_households / cohort_households AS retention,
       sum(sales_value)::DECIMAL(22, 2) AS revenue
FROM lines JOIN members USING (household_key)
GROUP BY 1, 2, 3
