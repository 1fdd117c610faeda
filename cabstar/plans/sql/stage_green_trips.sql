SELECT * FROM staged_green
