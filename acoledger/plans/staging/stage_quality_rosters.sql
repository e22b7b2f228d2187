SELECT * EXCLUDE (file_date), {day:file_date} AS file_date FROM quality_rosters
