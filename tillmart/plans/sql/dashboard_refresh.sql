WITH figures (measure, label, value) AS (
    SELECT 'revenue', '', sum(sales_value)::DOUBLE FROM lines
    UNION ALL SELECT 'baskets', '', count(DISTINCT basket_id) FROM lines
    UNION ALL SELECT 'units', '', sum(quantity) FROM lines
    UNION ALL SELECT 'average_basket', '', sum(sales_value) / count(DISTINCT basket_id) FROM lines
    UNION ALL SELECT 'coupon_share', '', -sum(coupon_disc) / nullif(sum(sales_value), 0) FROM lines
    UNION ALL
    SELECT 'redemption_rate', '', count(DISTINCT household_key) FILTER (responded) / nullif(count(DISTINCT household_key), 0)
    FROM responses
    UNION ALL
    SELECT 'month_revenue', strftime(date_key, '%Y-%m'), sum(sales_value)
    FROM lines WHERE last_day(date_key) <= (SELECT max(date_key) FROM lines) GROUP BY 2
    UNION ALL
    SELECT 'department_revenue', department, sum(sales_value) FROM lines JOIN products USING (product_id) GROUP BY 2
    UNION ALL
    (SELECT 'store_revenue', store_id::VARCHAR, sum(sales_value) FROM lines GROUP BY store_id ORDER BY 3 DESC, store_id LIMIT 10)
    UNION ALL
    SELECT 'type_rate', c.campaign_type,
           count(DISTINCT household_key) FILTER (responded) / nullif(count(DISTINCT household_key), 0)
    FROM campaigns c LEFT JOIN responses USING (campaign) GROUP BY 2
    UNION ALL
    SELECT 'type_redemptions', campaign_type, count(date_key) FROM campaigns LEFT JOIN redemptions USING (campaign) GROUP BY 2
    UNION ALL
    SELECT 'band_rate', income_band, count(DISTINCT household_key) FILTER (responded) / count(DISTINCT household_key)
    FROM responses JOIN households USING (household_key) GROUP BY 2
    UNION ALL
    SELECT 'band_revenue', income_band, sum(sales_value)
    FROM lines JOIN households USING (household_key) WHERE income_band <> 'Unknown' GROUP BY 2
)
FROM figures
