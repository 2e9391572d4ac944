SELECT table_name, derived_rows - broken_rows AS row_count, broken_rows AS rows_set_aside FROM gold_counts
