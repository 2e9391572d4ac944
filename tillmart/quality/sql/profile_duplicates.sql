WITH checks (table_name, checked_on) AS (
    VALUES ('transaction_data', 'row'), ('product', 'product_id'), ('hh_demographic', 'household_key'),
           ('campaign_desc', 'campaign'), ('campaign_table', 'household_key+campaign'), ('coupon', 'row'),
           ('coupon_redempt', 'row')
),
copies (table_name, size) AS (
    SELECT 'transaction_data', size
    FROM (SELECT * EXCLUDE (received_on), count(*) AS size FROM transaction_data GROUP BY ALL)
    UNION ALL SELECT 'product', count(*) FROM product GROUP BY product_id
    UNION ALL SELECT 'hh_demographic', count(*) FROM hh_demographic GROUP BY household_key
    UNION ALL SELECT 'campaign_desc', count(*) FROM campaign_desc GROUP BY campaign
    UNION ALL SELECT 'campaign_table', count(*) FROM campaign_table GROUP BY household_key, campaign
    UNION ALL SELECT 'coupon', count(*) FROM coupon GROUP BY coupon_upc, product_id, campaign
    UNION ALL SELECT 'coupon_redempt', count(*) FROM coupon_redempt GROUP BY household_key, day, coupon_upc, campaign
)
SELECT table_name, checked_on, coalesce(sum(size), 0)::BIGINT AS total_rows, total_rows - count(size) AS duplicate_rows,
       count(*) FILTER (size > 1) AS repeated_groups, coalesce(max(size), 0) AS largest_group
FROM checks LEFT JOIN copies USING (table_name)
GROUP BY table_name, checked_on
