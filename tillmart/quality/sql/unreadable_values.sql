WITH judged AS (
    SELECT *, regexp_matches(column_name, 'sales_value|_disc$') AS is_money,
           CASE WHEN is_money THEN abs(round_even(number * 100, 0)) < 1e12
                WHEN regexp_matches(column_name, 'day$|week_no') THEN whole_number BETWEEN -99999 AND 99999
                ELSE whole_number IS NOT NULL END AS is_readable
    FROM cells
    WHERE NOT is_text_column AND column_name <> 'manufacturer'
)
SELECT table_name, column_name, value AS raw_value,
       CASE WHEN value IS NULL THEN 'null' WHEN stripped = '' THEN 'blank'
            WHEN if(is_money, looks_numeric, looks_whole) THEN 'out_of_range' ELSE 'malformed' END AS reason,
       count(*) AS occurrences
FROM judged
WHERE is_readable IS NOT TRUE
GROUP BY ALL
