SELECT income_band, count(DISTINCT household_key) AS households, sum(sales_value)::DECIMAL(22, 2) AS revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM lines JOIN households USING (household_key)
WHERE income_band <> 'Unknown'
GROUP BY income_band
