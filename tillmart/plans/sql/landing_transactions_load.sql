SELECT *, '2014-02-01' AS _loaded_at FROM landing_till_records
