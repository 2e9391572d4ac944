WITH best_band AS (
    SELECT income_band
    FROM responses JOIN households USING (household_key)
    WHERE income_band <> 'Unknown'
    GROUP BY income_band
    ORDER BY count(DISTINCT household_key) FILTER (responded) / count(DISTINCT household_key) DESC,
             list_position(['Under 100K', '100-200K', '200K+'], income_band)
    LIMIT 1
),
targets AS (
    SELECT household_key, income_band,
           (SELECT coalesce(sum(sales_value), 0)::DECIMAL(22, 2) FROM lines WHERE household_key = h.household_key) AS revenue,
           (SELECT count(*) FROM responses WHERE household_key = h.household_key) AS campaigns_enrolled,
           (SELECT count(*) FROM responses WHERE household_key = h.household_key AND responded) AS campaigns_redeemed
    FROM households h JOIN best_band USING (income_band)
)
SELECT *, row_number() OVER (ORDER BY revenue DESC, household_key) AS position FROM targets
