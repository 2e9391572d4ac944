WITH shoppers AS (
    SELECT campaign, household_key, sum(sales_value) FILTER (date_key < start_date) AS spent_before,
           sum(sales_value) FILTER (date_key >= start_date) AS spent_during
    FROM campaigns JOIN lines ON date_key BETWEEN start_date - (end_date - start_date + 1)::INT AND end_date
    GROUP BY ALL
    HAVING spent_before IS NOT NULL
)
SELECT campaign, count(enrolled) AS enrolled_households, count(household_key) - count(enrolled) AS other_households,
       coalesce(sum(spent_before) FILTER (enrolled), 0)::DECIMAL(22, 2) AS enrolled_before,
       coalesce(sum(spent_during) FILTER (enrolled), 0)::DECIMAL(22, 2) AS enrolled_during,
       coalesce(sum(spent_before) FILTER (enrolled IS NULL), 0)::DECIMAL(22, 2) AS other_before,
       coalesce(sum(spent_during) FILTER (enrolled IS NULL), 0)::DECIMAL(22, 2) AS other_during,
       (enrolled_during - enrolled_before) / nullif(enrolled_households, 0)
           - (other_during - other_before) / nullif(other_households, 0) AS lift
FROM campaigns
LEFT JOIN shoppers USING (campaign)
LEFT JOIN (SELECT *, true AS enrolled FROM enrolments) USING (campaign, household_key)
WHERE end_date >= start_date
GROUP BY campaign
