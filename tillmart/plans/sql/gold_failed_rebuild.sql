SELECT table_name, derived_rows AS attempted_rows, broken_rows AS violating_rows,
       sum(broken_rows) OVER () = 0 AS rebuild_published, derived_rows - broken_rows AS current_rows
FROM gold_counts
