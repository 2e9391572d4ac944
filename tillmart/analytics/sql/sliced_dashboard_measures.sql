WITH chosen_households AS (FROM households WHERE income_band = 'Under 100K'),
chosen_products AS (FROM products WHERE brand = 'House'),
chosen_campaigns AS (FROM campaigns WHERE campaign_type = 'Personal'),
chosen_redemptions AS (
    FROM redemptions SEMI JOIN chosen_households USING (household_key) SEMI JOIN chosen_campaigns USING (campaign)
    WHERE year(date_key) = 2013
),
chosen_enrolments AS (
    FROM enrolments SEMI JOIN chosen_households USING (household_key) SEMI JOIN chosen_campaigns USING (campaign)
)
SELECT sum(sales_value)::DECIMAL(22, 2) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT basket_id) AS baskets,
       (SELECT count(*) FROM chosen_redemptions) AS redemptions,
       (SELECT count(DISTINCT household_key) FROM chosen_enrolments) AS enrolled_households,
       (SELECT count(DISTINCT household_key)
        FROM chosen_enrolments SEMI JOIN chosen_redemptions USING (campaign, household_key)) AS redeeming_households,
       (SELECT count(*)
        FROM coupon_links SEMI JOIN chosen_products USING (product_id) SEMI JOIN chosen_campaigns USING (campaign))
           AS coupon_links
FROM lines SEMI JOIN chosen_households USING (household_key) SEMI JOIN chosen_products USING (product_id)
WHERE year(date_key) = 2013
