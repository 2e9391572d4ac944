SELECT household_key, basket_id, product_id, quantity, sales_value, store_id, retail_disc, trans_time, week_no,
       coupon_disc, coupon_match_disc, date_key AS transaction_date,
       'transaction_data.csv' AS _source_file, '2014-02-01' AS _processed_at
FROM lines
