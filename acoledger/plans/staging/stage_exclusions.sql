SELECT * REPLACE ({day:file_date} AS file_date) FROM beneficiary_exclusions
