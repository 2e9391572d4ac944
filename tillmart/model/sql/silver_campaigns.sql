SELECT campaign, campaign_type AS description, start_date, end_date,
       'campaign_desc.csv' AS _source_file, '2014-02-01' AS _processed_at
FROM campaigns
