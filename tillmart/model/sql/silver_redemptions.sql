SELECT household_key, date_key AS redemption_date, coupon_upc, campaign,
       'coupon_redempt.csv' AS _source_file, '2014-02-01' AS _processed_at
FROM redemptions
