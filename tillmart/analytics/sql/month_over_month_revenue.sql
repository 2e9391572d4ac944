WITH months AS (
    SELECT last_day(date_key) AS month_end, sum(sales_value)::DECIMAL(22, 2) AS revenue FROM lines GROUP BY ALL
),
in_cents AS (
    SELECT *, (100 * lag(revenue) OVER (ORDER BY month_end))::HUGEINT AS base, (100 * revenue)::HUGEINT - base AS change
    FROM months
)
SELECT year(month_end)::INT AS year, month(month_end)::INT AS month, strftime(month_end, '%b') AS month_name, revenue,
       (change::BIGINT * 0.01)::DECIMAL(22, 2) AS mom_change,
       -- Tenths of a percent in whole numbers, rounded half away from zero.
       ((sign(change * base) * ((2000 * abs(change) + abs(base)) // nullif(2 * abs(base), 0)))::BIGINT * 0.1)
           ::DECIMAL(22, 1) AS mom_pct
FROM in_cents
