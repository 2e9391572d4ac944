SELECT campaign, department, count(*) AS lines, count(DISTINCT household_key) AS households,
       sum(sales_value)::DECIMAL(22, 2) AS revenue, -sum(coupon_disc)::DECIMAL(22, 2) AS coupon_discount
FROM lines
JOIN enrolments USING (household_key)
JOIN campaigns USING (campaign)
JOIN products USING (product_id)
SEMI JOIN coupon_links USING (campaign, product_id)
WHERE date_key BETWEEN start_date AND end_date
GROUP BY ALL
