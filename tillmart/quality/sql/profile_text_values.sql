WITH counts AS (
    SELECT table_name, column_name, value, count(*) AS occurrences, count(*) OVER per_column AS distinct_values
    FROM cells
    WHERE is_present
    GROUP BY table_name, column_name, value, number
    WINDOW per_column AS (PARTITION BY table_name, column_name)
    QUALIFY bool_or(number IS NULL) OVER per_column
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name
                           ORDER BY if(distinct_values > 50, -occurrences, 0), value))::INT AS position,
       value, occurrences, distinct_values
FROM counts
QUALIFY distinct_values <= 50 OR position <= 5
