WITH report_rows AS (
    SELECT DISTINCT false AS is_total, campaign_type FROM campaigns UNION ALL SELECT true, NULL
)
SELECT is_total, campaign_type,
       (SELECT count(DISTINCT household_key) FROM responses e
        WHERE is_total OR e.campaign_type IS NOT DISTINCT FROM r.campaign_type) AS enrolled_households,
       (SELECT count(DISTINCT household_key) FILTER (responded) FROM responses e
        WHERE is_total OR e.campaign_type IS NOT DISTINCT FROM r.campaign_type) AS redeeming_households,
       (SELECT count(DISTINCT household_key) FILTER (responded) / nullif(count(DISTINCT household_key), 0)
        FROM responses e WHERE is_total OR e.campaign_type IS NOT DISTINCT FROM r.campaign_type) AS redemption_rate,
       (SELECT count(*) FROM redemptions JOIN campaigns c USING (campaign)
        WHERE is_total OR c.campaign_type IS NOT DISTINCT FROM r.campaign_type) AS redemptions
FROM report_rows r
