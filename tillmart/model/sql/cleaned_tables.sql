-- The cleaned tables and the star model over the raw tables: the terms that the other definitions use.
-- In the patterns, [\t-\r\x85\pZ] is Unicode white space.
WITH till_numbers AS (
    SELECT household_key, basket_id, product_id, store_id, received_on,
           TRY_CAST(regexp_extract(COLUMNS(['day', 'quantity', 'trans_time', 'week_no']),
                    '^[\t-\r\x85\pZ]*([+-]?\d+)[\t-\r\x85\pZ]*$', 1) AS BIGINT),
           TRY_CAST(regexp_extract(COLUMNS(['sales_value', 'retail_disc', 'coupon_disc', 'coupon_match_disc']),
                    '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE)
    FROM transaction_data
),
till_rows AS (
    SELECT household_key, basket_id, product_id, store_id, received_on, quantity, trans_time,
           CASE WHEN day BETWEEN -99999 AND 99999 THEN DATE '2011-12-31' + day::INT END AS date_key,
           CASE WHEN week_no BETWEEN -99999 AND 99999 THEN week_no END AS week_no,
           (TRY_CAST(round_even(COLUMNS('sales_value|_disc$') * 100, 0) AS DECIMAL(12, 0)) * 0.01)::DECIMAL(12, 2)
    FROM till_numbers
),
readable_till_rows AS (
    SELECT * FROM till_rows WHERE COLUMNS(*) IS NOT NULL
),
lines AS (
    SELECT * REPLACE (-abs(retail_disc) AS retail_disc)
    FROM readable_till_rows
    WHERE quantity <> 0 OR sales_value <> 0
),
stripped_product_rows AS (
    SELECT product_id, manufacturer, update_id, changed_on,
           regexp_replace(COLUMNS('department|brand|_desc$|size'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM (FROM product UNION ALL BY NAME FROM product_update)
),
product_rows AS (
    SELECT product_id, manufacturer, regexp_replace(COLUMNS('department|brand|_desc$|size'), '^$', 'UNKNOWN'),
           update_id, changed_on
    FROM stripped_product_rows
),
products AS (
    SELECT * EXCLUDE (update_id, changed_on) FROM product_rows WHERE update_id IS NULL
),
demographics AS (
    SELECT household_key,
           regexp_replace(COLUMNS(* EXCLUDE (household_key)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM hh_demographic
),
campaigns AS (
    SELECT campaign, regexp_replace(description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS campaign_type,
           DATE '2011-12-31' + start_day AS start_date, DATE '2011-12-31' + end_day AS end_date
    FROM (
        SELECT campaign, description,
               TRY_CAST(regexp_extract(COLUMNS('_day$'), '^[\t-\r\x85\pZ]*([+-]?0*\d{1,5})[\t-\r\x85\pZ]*$', 1) AS INT)
        FROM campaign_desc
    )
    WHERE start_day IS NOT NULL AND end_day IS NOT NULL
),
enrolments AS (
    SELECT DISTINCT campaign, household_key FROM campaign_table WHERE campaign IS NOT NULL AND household_key IS NOT NULL
),
coupon_links AS (
    SELECT DISTINCT coupon_upc, product_id, campaign FROM coupon WHERE COLUMNS(*) IS NOT NULL
),
catalogued_links AS (
    FROM coupon_links SEMI JOIN product USING (product_id)
),
redemption_rows AS (
    SELECT household_key, coupon_upc, campaign,
           DATE '2011-12-31'
               + TRY_CAST(regexp_extract(day, '^[\t-\r\x85\pZ]*([+-]?0*\d{1,5})[\t-\r\x85\pZ]*$', 1) AS INT) AS date_key
    FROM coupon_redempt
),
redemptions AS (
    FROM redemption_rows WHERE COLUMNS(*) IS NOT NULL
),
dates AS (
    SELECT date_key FROM lines UNION SELECT date_key FROM redemptions
),
coupons AS (
    SELECT coupon_upc FROM coupon_links UNION SELECT coupon_upc FROM redemptions
),
households AS (
    SELECT household_key, coalesce(COLUMNS(* EXCLUDE (household_key)), 'Unknown'),
           CASE WHEN NOT regexp_matches(coalesce(demographics.income_desc, ''), '\d') THEN 'Unknown'
                WHEN regexp_matches(demographics.income_desc, '^\D*0*\d{1,2}(\D|$)') THEN 'Under 100K'
                WHEN regexp_matches(demographics.income_desc, '^\D*0*1\d\d(\D|$)') THEN '100-200K'
                ELSE '200K+' END AS income_band
    FROM (
        SELECT household_key FROM lines
        UNION SELECT household_key FROM enrolments
        UNION SELECT household_key FROM redemptions
    )
    LEFT JOIN demographics USING (household_key)
),
-- The enrolments in listed campaigns, and whether the household redeemed in that campaign.
responses AS (
    SELECT campaign, campaign_type, household_key,
           EXISTS (FROM redemptions r WHERE r.campaign = e.campaign AND r.household_key = e.household_key) AS responded
    FROM enrolments e JOIN campaigns USING (campaign)
),
silver_counts (table_name, source_name, rows_in, rows_readable, rows_out) AS (
    SELECT 'transactions', 'transaction_data', count(*), (SELECT count(*) FROM readable_till_rows),
           (SELECT count(*) FROM lines) FROM transaction_data
    UNION ALL SELECT 'products', 'product', count(*), count(*), count(*) FROM product
    UNION ALL SELECT 'households', 'hh_demographic', count(*), count(*), count(*) FROM hh_demographic
    UNION ALL SELECT 'campaign_desc', 'campaign_desc', (SELECT count(*) FROM campaign_desc), count(*), count(*)
              FROM campaigns
    UNION ALL SELECT 'campaign_table', 'campaign_table', (SELECT count(*) FROM campaign_table), count(*), count(*)
              FROM campaign_table SEMI JOIN enrolments USING (campaign, household_key)
    UNION ALL SELECT 'coupon', 'coupon', (SELECT count(*) FROM coupon), count(*), (SELECT count(*) FROM coupon_links)
              FROM coupon SEMI JOIN coupon_links USING (coupon_upc, product_id, campaign)
    UNION ALL SELECT 'coupon_redempt', 'coupon_redempt', (SELECT count(*) FROM coupon_redempt), count(*), count(*)
              FROM redemptions
),
-- Each gold table's rows before validation, and those among them with a product or campaign that isn't known.
gold_counts (table_name, derived_rows, broken_rows) AS (
    SELECT 'dim_date', count(*), 0::BIGINT FROM dates
    UNION ALL SELECT 'dim_product', count(*), 0 FROM product
    UNION ALL SELECT 'dim_household', count(*), 0 FROM households
    UNION ALL SELECT 'dim_store', count(DISTINCT store_id), 0 FROM lines
    UNION ALL SELECT 'dim_campaign', count(*), 0 FROM campaigns
    UNION ALL SELECT 'dim_coupon', count(*), 0 FROM coupons
    UNION ALL SELECT 'fact_sales', count(*), count(*) - count(product.product_id)
              FROM lines LEFT JOIN product USING (product_id)
    UNION ALL SELECT 'fact_coupon_redemption', count(*), count(*) - count(start_date)
              FROM redemptions LEFT JOIN campaigns USING (campaign)
    UNION ALL SELECT 'bridge_campaign_household', count(*), count(*) - count(start_date)
              FROM enrolments LEFT JOIN campaigns USING (campaign)
    UNION ALL SELECT 'bridge_coupon_product', count(*), count(*) - count(start_date)
              FROM catalogued_links LEFT JOIN campaigns USING (campaign)
),
raw_cells AS (
    SELECT 'transaction_data' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (received_on))::VARCHAR FROM transaction_data)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'hh_demographic', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hh_demographic) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'campaign_desc', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campaign_desc) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'campaign_table', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campaign_table) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'coupon', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM coupon) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'coupon_redempt', *
    FROM (SELECT COLUMNS(* EXCLUDE (received_on))::VARCHAR FROM coupon_redempt)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
-- Every value of the seven raw tables as text, with the ways in which it can be read.
cells AS (
    SELECT *,
           regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
           coalesce(value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                                  'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
                    false) AS is_present,
           regexp_full_match(stripped, '[+-]?\d+') AS looks_whole,
           regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS looks_numeric,
           CASE WHEN looks_whole THEN TRY_CAST(stripped AS BIGINT) END AS whole_number,
           CASE WHEN looks_numeric AND isfinite(TRY_CAST(stripped AS DOUBLE)) THEN TRY_CAST(stripped AS DOUBLE) END AS number,
           regexp_matches(column_name, '_desc$|^(description|department|brand|curr_size_of_product|marital_status_code)$')
               AS is_text_column
    FROM raw_cells
),
-- The records of the delivered files, numbered from 1 for the header, as lists of unquoted fields.
landing_records AS (
    SELECT file_id, record_number,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1)] AS fields
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_number
        FROM (
            SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS records
            FROM landing_files
        )
    )
),
landing_shapes AS (
    SELECT file_id, file_name, max(len(fields)) AS column_count, count(fields) - 1 AS row_count,
           sum(len([field FOR field IN fields IF field = ''])) FILTER (record_number > 1) AS empty_fields,
           CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
                WHEN file_name = 'causal_data.csv' THEN 'skipped'
                WHEN count(fields) < 2 THEN 'empty'
                WHEN min(len(fields)) < max(len(fields)) THEN 'ragged'
                ELSE 'loadable' END AS status
    FROM landing_files LEFT JOIN landing_records USING (file_id)
    GROUP BY file_id, file_name
),
landing_till_records AS (
    SELECT file_id,
           fields[list_position(header, 'household_key')] AS household_key,
           fields[list_position(header, 'basket_id')] AS basket_id,
           fields[list_position(header, 'day')] AS day,
           fields[list_position(header, 'product_id')] AS product_id,
           fields[list_position(header, 'quantity')] AS quantity,
           fields[list_position(header, 'sales_value')] AS sales_value,
           fields[list_position(header, 'store_id')] AS store_id,
           fields[list_position(header, 'retail_disc')] AS retail_disc,
           fields[list_position(header, 'trans_time')] AS trans_time,
           fields[list_position(header, 'week_no')] AS week_no,
           fields[list_position(header, 'coupon_disc')] AS coupon_disc,
           fields[list_position(header, 'coupon_match_disc')] AS coupon_match_disc,
           file_name AS _source_file
    FROM landing_records
    JOIN (SELECT file_id, [lower(name) FOR name IN fields] AS header FROM landing_records WHERE record_number = 1)
        USING (file_id)
    JOIN landing_shapes USING (file_id)
    WHERE record_number > 1 AND status = 'loadable' AND lower(file_name) = 'transaction_data.csv'
),
basket_products AS (
    SELECT DISTINCT basket_id, product_id FROM lines WHERE quantity > 0
),
-- Each redemption with the coupon-discounted lines of that household and day that the coupon covers.
matched_redemptions AS (
    SELECT household_key, date_key, coupon_upc, campaign, count(*) AS matched_lines,
           -sum(coupon_disc)::DECIMAL(22, 2) AS coupon_discount
    FROM (SELECT DISTINCT * FROM redemptions)
    JOIN lines USING (household_key, date_key)
    JOIN coupon_links USING (coupon_upc, campaign, product_id)
    WHERE coupon_disc < 0
    GROUP BY ALL
)
