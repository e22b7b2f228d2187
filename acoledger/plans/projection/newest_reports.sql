-- uses: expenditures_quarterly
SELECT DISTINCT aco_id, performance_year, period, quarter_num,
       submission_id AS quarterly_submission_id, file_path AS quarterly_file_path
FROM expenditures_quarterly
WHERE is_latest_submission AND period IS NOT NULL AND performance_year IS NOT NULL
