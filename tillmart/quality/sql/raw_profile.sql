SELECT table_name, column_name, count(*) AS row_count, (count(*) OVER (PARTITION BY table_name))::INT AS column_count,
       count(*) FILTER (is_present) AS present_values, count(*) FILTER (NOT is_present OR stripped = '') AS missing_values,
       count(DISTINCT value) FILTER (is_present) AS distinct_values, count(number) AS numeric_values,
       CASE present_values WHEN 0 THEN 'empty' WHEN count(whole_number) THEN 'integer' WHEN count(number) THEN 'decimal'
            ELSE 'text' END AS inferred_type
FROM cells
GROUP BY table_name, column_name
