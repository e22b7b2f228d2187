-- uses: member_month_benchmark
SELECT *, medical_paid - benchmark_total AS variance_total,
       row_number() OVER (PARTITION BY aco_id, performance_year
                          ORDER BY round(variance_total, 2) DESC, person_id)::INTEGER AS member_rank
FROM (
    SELECT aco_id, performance_year, person_id, count(*) AS member_month_count,
           sum(medical_paid) AS medical_paid, sum(risk_adjusted_benchmark_pmpm_capped) AS benchmark_total
    FROM member_month_benchmark WHERE variance_to_risk_adjusted_capped IS NOT NULL GROUP BY ALL
)
QUALIFY member_rank <= 10
