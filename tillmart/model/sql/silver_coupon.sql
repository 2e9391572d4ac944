SELECT *, 'coupon.csv' AS _source_file, '2014-02-01' AS _processed_at FROM coupon_links
