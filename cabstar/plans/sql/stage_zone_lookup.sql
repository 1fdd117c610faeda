SELECT * FROM staged_lookup
