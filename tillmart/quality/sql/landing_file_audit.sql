SELECT file_id, status, lower(file_name[:-5]) AS table_name, column_count::INT AS column_count, row_count,
       empty_fields::BIGINT AS empty_fields
FROM landing_shapes
WHERE status = 'loadable'
UNION ALL BY NAME
SELECT file_id, status FROM landing_shapes WHERE status <> 'loadable'
