UNPIVOT (
    SELECT count(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS orphan_product_fk,
           count(*) FILTER (household_key NOT IN (SELECT household_key FROM households)) AS orphan_household_fk,
           count(*) FILTER (store_id NOT IN (SELECT store_id FROM lines)) AS orphan_store_fk,
           count(*) FILTER (date_key NOT IN (FROM dates)) AS orphan_date_fk,
           (SELECT count(*) FROM redemptions ANTI JOIN coupons USING (coupon_upc)) AS orphan_redemption_coupon_fk,
           (SELECT count(*) FROM redemptions ANTI JOIN campaigns USING (campaign)) AS orphan_redemption_campaign_fk,
           (SELECT count(*) FROM catalogued_links ANTI JOIN products USING (product_id)) AS orphan_couponproduct_product_fk,
           count(*) FILTER (sales_value < 0) AS negative_sales,
           count(*) FILTER (quantity < 0) AS negative_quantity,
           count(*) FILTER (retail_disc > 0) AS positive_retail_disc,
           (SELECT count(*) FROM products WHERE department = 'UNKNOWN') AS unknown_dept_products
    FROM lines
) ON COLUMNS(*) INTO NAME check_name VALUE issues
