SELECT attribute, segment, count(DISTINCT household_key) AS enrolled_households,
       count(DISTINCT household_key) FILTER (responded) AS redeeming_households,
       redeeming_households / enrolled_households AS redemption_rate
FROM (UNPIVOT households ON COLUMNS(* EXCLUDE (household_key)) INTO NAME attribute VALUE segment)
JOIN responses USING (household_key)
GROUP BY attribute, segment
