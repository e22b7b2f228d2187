-- uses: newest_reports, benchmark_historical, expenditures_annual
SELECT q.*,
       b.submission_id AS benchmark_submission_id, b.file_path AS benchmark_file_path,
       b.is_latest_submission AS is_latest_benchmark_submission,
       a.file_path AS annual_file_path, a.benchmark_year AS annual_expenditure_benchmark_year,
       a.submission_id AS annual_expenditure_submission_id,
       coalesce(terms.acpt_performance_year_label, 'PY1') AS acpt_performance_year_label,
       terms.aco_id IS NULL AS is_agreement_defaulted
FROM newest_reports q
JOIN (
    SELECT DISTINCT ON (aco_id, performance_year, submission_id) *
    FROM benchmark_historical ORDER BY submission_rank
) b USING (aco_id, performance_year)
LEFT JOIN (
    SELECT DISTINCT ON (aco_id, performance_year, submission_id) *
    FROM expenditures_annual WHERE benchmark_year_label = 'BY3' ORDER BY submission_rank
) a USING (aco_id, performance_year, submission_id)
LEFT JOIN aco_agreements terms USING (aco_id, performance_year)
