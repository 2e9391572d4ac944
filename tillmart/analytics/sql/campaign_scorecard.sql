SELECT campaign, campaign_type,
       (SELECT count(*) FROM enrolments WHERE campaign = c.campaign) AS enrolled_households,
       (SELECT count(DISTINCT coupon_upc) FROM catalogued_links WHERE campaign = c.campaign) AS coupons,
       (SELECT count(DISTINCT product_id) FROM catalogued_links WHERE campaign = c.campaign) AS covered_products,
       (SELECT count(*) FROM redemptions WHERE campaign = c.campaign) AS redemptions,
       (SELECT count(*) FROM responses WHERE campaign = c.campaign AND responded) AS redeeming_households,
       (SELECT avg(responded::INT) FROM responses WHERE campaign = c.campaign) AS redemption_rate,
       (SELECT coalesce(sum(sales_value), 0)::DECIMAL(22, 2) FROM lines JOIN enrolments USING (household_key)
        WHERE campaign = c.campaign AND date_key BETWEEN start_date AND end_date) AS enrolled_revenue
FROM campaigns c
