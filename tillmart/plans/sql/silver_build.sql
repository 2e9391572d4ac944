SELECT table_name, rows_in, rows_in - rows_readable AS rows_unreadable, rows_readable - rows_out AS rows_dropped, rows_out
FROM silver_counts
