SELECT DISTINCT store_id FROM lines
