SELECT campaign, start_date IS NOT NULL AS listed, count(*) AS redemptions,
       count(*) - count(DISTINCT row(household_key, coupon_upc, date_key)) AS repeated,
       count(*) - count(enrolled) AS not_enrolled, count(*) - count(issued) AS not_issued,
       sum((date_key NOT BETWEEN start_date AND end_date)::INT)::BIGINT AS outside_dates
FROM redemptions
LEFT JOIN campaigns USING (campaign)
LEFT JOIN (SELECT *, true AS enrolled FROM enrolments) USING (campaign, household_key)
LEFT JOIN (SELECT DISTINCT campaign, coupon_upc, true AS issued FROM coupon_links) USING (campaign, coupon_upc)
GROUP BY campaign, start_date
