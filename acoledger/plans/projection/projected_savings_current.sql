-- uses: projected_savings
SELECT * EXCLUDE (is_latest_benchmark_submission, is_calculable),
       mean_projected_updated_benchmark / 12 AS mean_projected_updated_benchmark_pmpm,
       aco_expenditure_per_capita / 12 AS aco_expenditure_per_capita_pmpm
FROM projected_savings WHERE is_calculable AND is_latest_benchmark_submission
