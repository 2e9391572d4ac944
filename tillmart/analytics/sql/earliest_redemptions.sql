SELECT household_key, date_key AS redeemed_on, campaign_type, start_date AS campaign_start, end_date AS campaign_end,
       coupon_upc, age_desc, income_desc, household_size_desc
FROM redemptions JOIN campaigns USING (campaign) JOIN households USING (household_key)
ORDER BY redeemed_on, household_key, campaign_type NULLS LAST, campaign_start, campaign_end, coupon_upc
LIMIT 30
