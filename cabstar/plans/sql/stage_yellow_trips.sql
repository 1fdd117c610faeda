SELECT * FROM staged_yellow
