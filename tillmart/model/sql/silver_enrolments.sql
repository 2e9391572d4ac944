SELECT regexp_replace(description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS description, household_key, campaign,
       'campaign_table.csv' AS _source_file, '2014-02-01' AS _processed_at
FROM campaign_table SEMI JOIN enrolments USING (campaign, household_key)
