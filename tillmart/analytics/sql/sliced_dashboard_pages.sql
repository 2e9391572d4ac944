WITH slices (slice_name, chosen_year, chosen_brand, chosen_department, chosen_band, chosen_type) AS (
    VALUES ('year', 2013, NULL, NULL, NULL, NULL),
           ('offer', NULL, 'House', NULL, NULL, 'Personal'),
           ('niche', 2012, NULL, 'GARDEN', '100-200K', NULL)
),
sold AS (
    FROM slices, (FROM lines LEFT JOIN products USING (product_id) JOIN households USING (household_key))
    WHERE (chosen_year IS NULL OR year(date_key) = chosen_year) AND (chosen_brand IS NULL OR brand = chosen_brand)
      AND (chosen_department IS NULL OR department = chosen_department)
      AND (chosen_band IS NULL OR income_band = chosen_band)
),
redeemed AS (
    FROM slices, (FROM redemptions LEFT JOIN campaigns USING (campaign) JOIN households USING (household_key))
    WHERE (chosen_year IS NULL OR year(date_key) = chosen_year) AND (chosen_band IS NULL OR income_band = chosen_band)
      AND (chosen_type IS NULL OR campaign_type = chosen_type)
),
listed AS (
    FROM slices, campaigns WHERE chosen_type IS NULL OR campaign_type = chosen_type
),
enrolled AS (
    SELECT slice_name, campaign, household_key, income_band, responder
    FROM listed JOIN enrolments USING (campaign) JOIN households USING (household_key)
    LEFT JOIN (SELECT DISTINCT slice_name, campaign, household_key, household_key AS responder FROM redeemed)
        USING (slice_name, campaign, household_key)
    WHERE chosen_band IS NULL OR income_band = chosen_band
),
totals AS (
    SELECT slice_name, sum(sales_value)::DOUBLE AS revenue, count(DISTINCT basket_id)::DOUBLE AS baskets,
           sum(quantity)::DOUBLE AS units, revenue / baskets AS average_basket,
           -sum(coupon_disc) / nullif(revenue, 0) AS coupon_share
    FROM slices LEFT JOIN sold USING (slice_name)
    GROUP BY slice_name
),
figures (slice_name, measure, label, value) AS (
    SELECT slice_name, measure, '', value
    FROM totals UNPIVOT INCLUDE NULLS (value FOR measure IN (revenue, baskets, units, average_basket, coupon_share))
    UNION ALL
    SELECT slice_name, 'redemptions', '', count(campaign) FROM slices LEFT JOIN redeemed USING (slice_name) GROUP BY 1
    UNION ALL
    SELECT slice_name, 'redemption_rate', '', count(DISTINCT responder) / nullif(count(DISTINCT household_key), 0)
    FROM slices LEFT JOIN enrolled USING (slice_name) GROUP BY 1
    UNION ALL
    SELECT slice_name, 'month_revenue', strftime(date_key, '%Y-%m'), sum(sales_value)
    FROM sold WHERE last_day(date_key) <= (SELECT max(date_key) FROM lines) GROUP BY 1, 3
    UNION ALL
    SELECT slice_name, 'department_revenue', department, sum(sales_value)
    FROM sold SEMI JOIN products USING (product_id) GROUP BY 1, 3
    UNION ALL
    SELECT slice_name, 'store_revenue', store_id::VARCHAR, sum(sales_value)
    FROM sold GROUP BY slice_name, store_id
    QUALIFY row_number() OVER (PARTITION BY slice_name ORDER BY sum(sales_value) DESC, store_id) <= 10
    UNION ALL
    SELECT slice_name, 'type_rate', campaign_type, count(DISTINCT responder) / nullif(count(DISTINCT household_key), 0)
    FROM listed LEFT JOIN enrolled USING (slice_name, campaign) GROUP BY 1, 3
    UNION ALL
    SELECT slice_name, 'type_redemptions', listed.campaign_type, count(date_key)
    FROM listed LEFT JOIN redeemed USING (slice_name, campaign) GROUP BY 1, 3
    UNION ALL
    SELECT slice_name, 'band_rate', income_band, count(DISTINCT responder) / count(DISTINCT household_key)
    FROM enrolled GROUP BY 1, 3
    UNION ALL
    SELECT slice_name, 'band_revenue', income_band, sum(sales_value) FROM sold WHERE income_band <> 'Unknown' GROUP BY 1, 3
)
FROM figures
