WITH numbers AS (
    SELECT TRY_CAST(regexp_extract(COLUMNS('household_key|(basket|product|store)_id|day|quantity|trans_time|week_no'),
                    '^[\t-\r\x85\pZ]*([+-]?\d+)[\t-\r\x85\pZ]*$', 1) AS BIGINT),
           TRY_CAST(round_even(100 * TRY_CAST(regexp_extract(COLUMNS('sales_value|_disc$'),
                    '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE), 0)
                    AS DECIMAL(12, 0)) * 0.01
    FROM landing_till_records
    WHERE file_id IN (
        SELECT min(file_id) FROM landing_files SEMI JOIN landing_till_records USING (file_id) GROUP BY content
    )
),
all_lines (date_key, sales_value, is_added) AS (
    SELECT date_key, sales_value, false FROM lines
    UNION ALL
    SELECT DATE '2011-12-31' + day::INT, sales_value, true
    FROM (FROM numbers WHERE COLUMNS(*) IS NOT NULL)
    WHERE day BETWEEN -99999 AND 99999 AND week_no BETWEEN -99999 AND 99999 AND (quantity <> 0 OR sales_value <> 0)
)
SELECT date_key, count(*) FILTER (NOT is_added) AS earlier_lines, count(*) FILTER (is_added) AS added_lines,
       sum(sales_value)::DECIMAL(22, 2) AS revenue
FROM all_lines
GROUP BY ALL
