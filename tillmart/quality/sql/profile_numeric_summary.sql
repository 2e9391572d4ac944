SELECT table_name, column_name, count(number) AS value_count, favg(number) AS mean, stddev_samp(number) AS std_dev,
       min(number) AS minimum, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, max(number) AS maximum
FROM cells
WHERE NOT is_text_column
GROUP BY ALL
