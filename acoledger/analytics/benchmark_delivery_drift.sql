-- uses: projected_savings
SELECT aco_id, performance_year, period, benchmark_submission_id, savings_status,
       lag(benchmark_submission_id) OVER oldest_first AS previous_submission_id,
       lag(savings_status) OVER oldest_first AS previous_savings_status,
       mean_projected_updated_benchmark - lag(mean_projected_updated_benchmark) OVER oldest_first
           AS benchmark_change,
       projected_savings_percentage - lag(projected_savings_percentage) OVER oldest_first
           AS savings_percentage_change,
       savings_status IS DISTINCT FROM lag(savings_status) OVER oldest_first AS status_changed
FROM projected_savings
NATURAL JOIN (
    SELECT aco_id, performance_year, submission_id AS benchmark_submission_id, min(submission_rank) AS age
    FROM benchmark_historical GROUP BY ALL
)
WHERE is_calculable
WINDOW oldest_first AS (PARTITION BY aco_id, performance_year, period ORDER BY age DESC)
QUALIFY previous_submission_id IS NOT NULL
