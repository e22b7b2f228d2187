-- uses: quarter_cohorts
SELECT * EXCLUDE (benchmark_submission_id, dollars, monthly_rate, national_change) FROM quarter_cohorts
