WITH starting AS (
    SELECT * EXCLUDE (update_id)
    FROM product_rows
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_on DESC NULLS LAST, update_id DESC) = 1
),
delivered_text AS (
    SELECT file_id, received_on AS changed_on, record_number,
           fields[list_position(header, 'product_id')] AS product_id,
           fields[list_position(header, 'manufacturer')] AS manufacturer,
           fields[list_position(header, 'department')] AS department,
           fields[list_position(header, 'brand')] AS brand,
           fields[list_position(header, 'commodity_desc')] AS commodity_desc,
           fields[list_position(header, 'sub_commodity_desc')] AS sub_commodity_desc,
           fields[list_position(header, 'curr_size_of_product')] AS curr_size_of_product
    FROM landing_records
    JOIN (SELECT file_id, [lower(name) FOR name IN fields] AS header FROM landing_records WHERE record_number = 1)
        USING (file_id)
    JOIN (SELECT file_id, status FROM landing_shapes) USING (file_id)
    JOIN landing_files USING (file_id)
    WHERE record_number > 1 AND status = 'loadable' AND lower(file_name) = 'product.csv'
),
delivered AS (
    SELECT file_id, changed_on, record_number,
           TRY_CAST(regexp_extract(COLUMNS(['product_id', 'manufacturer']),
                    '^[\t-\r\x85\pZ]*([+-]?\d+)[\t-\r\x85\pZ]*$', 1) AS BIGINT),
           regexp_replace(regexp_replace(COLUMNS('department|brand|_desc$|size'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '^$', 'UNKNOWN')
    FROM delivered_text
),
states AS (
    SELECT *, row(manufacturer, department, brand, commodity_desc, sub_commodity_desc, curr_size_of_product) AS state
    FROM (FROM starting UNION ALL BY NAME FROM delivered)
    WHERE product_id IS NOT NULL
)
SELECT latest.* EXCLUDE (record_number, state),
       CASE WHEN original.product_id IS NULL THEN 'inserted'
            WHEN latest.state IS DISTINCT FROM original.state THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM states latest LEFT JOIN states original ON original.product_id = latest.product_id AND original.file_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY latest.product_id
    ORDER BY latest.changed_on DESC NULLS LAST, latest.file_id DESC NULLS LAST, latest.record_number DESC
) = 1
