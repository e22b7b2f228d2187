-- uses: projected_benchmark_by_type
SELECT * EXCLUDE (is_latest_benchmark_submission, is_calculable),
       projected_updated_benchmark_expenditure / 12 AS projected_updated_benchmark_expenditure_pmpm
FROM projected_benchmark_by_type WHERE is_calculable AND is_latest_benchmark_submission
